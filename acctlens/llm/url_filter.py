"""Judging pages by their address: host rules and a weighted vocabulary.

A rule allows or blocks a host, all its subdomains and the paths that start
with the rule's path; of several the longest decides. All other addresses are
searched for listed terms with an Aho-Corasick automaton, from the host to the
end of query and fragment, with %-escapes decoded and ``-``, ``_`` and ``+`` read
as spaces. A hit counts only as a whole word, with no letter or digit on either
side; a few stems that no ordinary word contains also count inside a longer one.
An address is blocked when the weights of its distinct terms reach
``BLOCK_WEIGHT``: one strict term is enough, soft terms need company.

Soft terms name a subject that honest pages treat too, such as gambling. Next to a
word that offers it (``online gambling``, ``sexcams``) they are strict.

Nulls: a null address has no terms and is allowed. An address without ``://``
has an empty host and path and fits no rule, but its terms count. Equal
addresses are judged alike.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import product
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_WEIGHT = 2

# Strict terms that no ordinary word contains.
STEMS = frozenset("""
    blowjob camgirl camwhore cumshot gangbang hentai keygen milfs porn viagra warez xvideo
    xxx
""".split())

# Strict terms: pornography, prostitution, prescription drugs, piracy and fraud, in English,
# German, French, Spanish, Italian, Portuguese, Dutch, Polish and Russian.
STRICT_TERMS = frozenset("""
    bdsm bukkake cialis creampie deepthroat dildo escorts fetish footjob handjob levitra milf
    nsfw onlyfans shemale threesome upskirt
    ficken fotze hobbyhuren huren muschi nutten sexkontakte titten
    baise escorte nichons partouze putes salope
    follar putas tetas tetonas
    mignotte puttane scopare
    buceta gostosas
    geile hoeren neuken
    cipki dupeczki kurwy ruchanie
    eskortnitsy porevo prostitutki seks
    kamagra modafinil oxycodone phentermine sildenafil tadalafil tramadol xanax
    nulled serialz torrentz
    fullz malware phishing spam
""".split())

# Soft terms: subjects that honest pages have too.
SOFT_TERMS = frozenset("""
    adult babes dating erotic erotica escort naked nude nudes sex sexy
    baccarat bet bets betting bingo blackjack bookmaker casino casinos gambling jackpot lottery
    poker roulette slots sportsbook
    erotik gluecksspiel spielautomaten sportwetten wetten
    casinospel gokken
    apuestas loteria tragaperras
    azzardo scommesse
    apostas cassino
    kasyno randki zaklady
    kazino stavki
    pills steroids
    loan loans payday
    replica replicas torrent torrents
""".split())

# Words that offer a subject when they stand next to it; ``x`` rates it as pornographic.
OFFERS = frozenset("""
    bonus bonuses buy cams cam chat cheap clips discount download downloads free gratis hookup
    hot kaufen live movies online pics play pornos shop sites spins tube video videos
    webcam win x
""".split())


def vocabulary(strict: Iterable[str] = STRICT_TERMS | STEMS, soft: Iterable[str] = SOFT_TERMS,
               offers: Iterable[str] = OFFERS) -> dict[str, int]:
    """Weights of all terms, with soft ones joined to offers, as two words or as one."""
    terms = dict.fromkeys(soft, 1)
    for pair in product(list(terms), offers):
        for first, second in (pair, pair[::-1]):
            terms[first + second] = terms[f"{first} {second}"] = BLOCK_WEIGHT
    return terms | dict.fromkeys(strict, BLOCK_WEIGHT)


TERMS = vocabulary()

_ADDRESS = re.compile(r"://([^/?#]*)([^?#]*)", re.DOTALL)
_JOINTS = str.maketrans("-_+", "   ")
_UPPER = {code: code + 32 for code in range(ord("A"), ord("Z") + 1)}


def host_and_path(url: str | None) -> tuple[str, str]:
    """What follows the first ``://``: the host with A-Z lower-cased, and the path."""
    found = _ADDRESS.search(url or "")
    return (found[1].translate(_UPPER), found[2]) if found else ("", "")


class Rules:
    """Rules such as ``("block", "example.com/shop/")``, found by host suffix."""

    def __init__(self, rules: Sequence[tuple[str, str]]) -> None:
        self._by_host: dict[str, list[tuple[str, str, str]]] = {}
        for verdict, rule in rules:
            host, slash, path = rule.partition("/")
            self._by_host.setdefault(host, []).append((slash + path, rule, verdict))

    def find(self, host: str, path: str) -> tuple[str, str] | None:
        """The longest fitting rule and its verdict."""
        labels = host.split(".")
        fitting = [(rule, verdict) for i in range(len(labels))
                   for start, rule, verdict in self._by_host.get(".".join(labels[i:]), ())
                   if path.startswith(start)]
        return max(fitting, key=lambda found: len(found[0]), default=None)


def term_finder(terms: Mapping[str, int]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for term in terms:
        automaton.add_word(term, term)
    automaton.make_automaton()
    return automaton


def terms_in(text: str, finder: ahocorasick.Automaton) -> set[str]:
    """The distinct terms that occur in ``text`` as whole words, and stems anywhere."""
    if not len(finder):
        return set()
    edged = f" {text} "
    return {term for end, term in finder.iter(edged)
            if term in STEMS
            or not edged[end + 1].isalnum() and not edged[end - len(term)].isalnum()}


def address_terms(url: str | None, finder: ahocorasick.Automaton) -> set[str]:
    """The distinct terms of a whole address."""
    return terms_in(unquote((url or "").translate(_JOINTS)).lower().translate(_JOINTS), finder)


def judge_urls(pages: DataFrame, rules: Sequence[tuple[str, str]] = (),
               terms: Mapping[str, int] = TERMS, block_weight: int = BLOCK_WEIGHT,
               id_column: str = "page_id", url_column: str = "url") -> DataFrame:
    """Host, path, deciding rule, verdict and listed terms of every row's address."""
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).alias("url"))
    id_type = rows.schema["id"].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        finder, known = term_finder(terms), Rules(rules)
        for batch in batches:
            found: dict[str, list] = {name: [] for name in
                                      ("host", "path", "rule", "verdict", "terms")}
            for url in batch.column("url").to_pylist():
                host, path = host_and_path(url)
                hits = sorted(address_terms(url, finder))
                blocked = sum(terms[term] for term in hits) >= block_weight
                rule, verdict = known.find(host, path) or (None, "block" if blocked else "allow")
                for name, value in zip(found, (host, path, rule, verdict, hits)):
                    found[name].append(value)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *(pa.array(found[n], pa.string())
                                       for n in ("host", "path", "rule", "verdict")),
                 pa.array(found["terms"], pa.list_(pa.string()))], ["id", *found])

    return rows.mapInArrow(judge, f"id {id_type}, host string, path string, rule string,"
                                  " verdict string, terms array<string>"
                           ).withColumnRenamed("id", id_column)
