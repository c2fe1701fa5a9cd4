"""Column expressions shared by the models, metrics and loaders. All are built-in Spark expressions, so they stay
inside whole-stage code generation; none needs a Python UDF."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SECONDS_PER_DAY = 86400


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_instant(c: str | Column) -> Column:
    """ISO-8601 text with `Z` or a `+hh:mm`/`-hh:mm` offset to that UTC instant.

    NULL stays NULL. Text that does not parse, the empty string included, fails the job whatever the session's
    ANSI setting, as a warehouse cast to a timestamp with time zone does.
    """
    text = _col(c)
    parsed = text.try_cast("timestamp")
    return F.when(text.isNotNull() & parsed.isNull(),
                  F.raise_error(F.concat(F.lit("not an ISO-8601 timestamp: '"), text, F.lit("'")))
                  ).otherwise(parsed).cast("timestamp")


def utc_day(ts: str | Column) -> Column:
    """The UTC calendar date of an instant, independent of the session time zone."""
    seconds = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(seconds / _SECONDS_PER_DAY).cast("int"))


def contributor_key(author_id: str | Column = "author_id", email: str | Column = "git_author_email") -> Column:
    """A commit's author: the linked account when there is one, else the lower-cased git e-mail; NULL if neither."""
    aid, mail = _col(author_id), _col(email)
    return F.when(aid.isNotNull(), F.concat(F.lit("id:"), aid.cast("string"))).when(
        mail.isNotNull(), F.concat(F.lit("email:"), F.lower(mail)))
