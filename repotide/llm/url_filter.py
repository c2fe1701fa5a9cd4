"""Judge web addresses by site rules and by a weighted vocabulary.

An address that a site rule fits gets the rule's verdict. All others are searched for the terms of a vocabulary, in one
pass over the address for all terms (Aho-Corasick). A term counts only where it stands as a word of its own, so that
`essex.example` holds no `sex`. The distinct terms found add up their weights: one strict term reaches the limit by itself,
soft terms only together. The query and the fragment are not searched, since tracking parameters say nothing about a page.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import cache
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: The summed weight of distinct terms from which an address is blocked.
LIMIT = 2
#: Terms that block an address alone.
STRICT = """
porn porno pornhub xxx hentai milf camgirl camgirls escort escorts striptease sextape
casino casinos roulette sportsbook
viagra cialis levitra xanax tramadol
warez keygen torrentz malware phishing
""".split()
#: Terms that block an address only beside others.
SOFT = """
adult adults sex sexy nude nudes naked erotic fetish cam cams dating hot x
bet bets betting poker slots jackpot gambling lottery bingo odds win
pill pills pharmacy drugs meds cheap discount prescription weightloss
spam farm seo backlinks clickbait free download downloads crack cracked serial torrent
ads ad adserver track tracker tracking banner banners popup click clicks
loan loans payday replica
""".split()
VOCABULARY = dict.fromkeys(SOFT, 1) | dict.fromkeys(STRICT, LIMIT)

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)")

#: A site rule: verdict (`allow` or `block`), host and path.
Rule = tuple[str, str, str]


@cache
def _automaton(terms: tuple[tuple[str, int], ...]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term, weight in terms:
        automaton.add_word(term, (term, weight))
    automaton.make_automaton()
    return automaton


def _terms(automaton: ahocorasick.Automaton, text: str) -> dict[str, int]:
    """The distinct terms that stand in `text` without a letter before or after them, with their weights."""
    found = {}
    for end, (term, weight) in automaton.iter(text):
        start = end + 1 - len(term)
        if not (text[start - 1:start].isalpha() or text[end + 1:end + 2].isalpha()):
            found[term] = weight
    return found


def _rule(rules: Mapping[str, list[Rule]], host: str, path: str) -> Rule | None:
    """The longest rule for the host or a domain above it whose path begins the given one."""
    labels = host.split(".")
    fitting = [rule for i in range(len(labels)) for rule in rules.get(".".join(labels[i:]), ()) if path.startswith(rule[2])]
    return max(fitting, key=lambda rule: (len(rule[1] + rule[2]), rule), default=None)


def judged_urls(pages: DataFrame, rules: Sequence[Rule] = (), vocabulary: Mapping[str, int] = VOCABULARY) -> DataFrame:
    """A verdict on the `url` of every row of `pages`.

    `rules` and `vocabulary` are held by every task, so they must fit its memory. A rule fits its host and all hosts below it.
    Of several that fit, the longest decides. Returns per row: page_id, host (A-Z lower-cased), path, rule (host and path of
    the rule that decided, else null), verdict (`allow` or `block`), weight and terms (distinct terms found and their summed
    weight, also where a rule decided). A null url, or one without `://`, has an empty host and path and is allowed. Repeated
    rows are judged alike; other columns are ignored.
    """
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule[1], []).append(rule)
    terms = tuple(sorted((term.lower(), weight) for term, weight in vocabulary.items() if term))

    def judge(url: bytes | None) -> tuple[str, str, str | None, str, int, list[str]]:
        parts = _ADDRESS.search((url or b"").decode("utf-8", "replace"))
        host, path = parts.groups() if parts else ("", "")
        host = host.encode().lower().decode()
        found = _terms(_automaton(terms), f"{host}{unquote(path).lower()}") if terms else {}
        weight, rule = sum(found.values()), _rule(by_host, host, path)
        verdict = rule[0] if rule else "block" if weight >= LIMIT else "allow"
        return host, path, rule and rule[1] + rule[2], verdict, weight, sorted(found)

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = list(zip(*map(judge, batch.column(1).to_pylist()), strict=True)) or [()] * 6
            kinds = (pa.string(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.list_(pa.string()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(values, kind) for values, kind in zip(results, kinds, strict=True))],
                ["page_id", "host", "path", "rule", "verdict", "weight", "terms"])

    return pages.select(F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("binary").alias("url")).mapInArrow(
        judged, "page_id long, host string, path string, rule string, verdict string, weight long, terms array<string>")
