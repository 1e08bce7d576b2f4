"""Judging urls by a list of host and path rules, and by rules learned from the judged ones.

Words that occur together in urls with a known verdict are counted, first
alone, then in combinations of one word more each time.  Combinations that are
frequent and nearly always carry the same verdict become rules.  Only those whose
verdict is still unsure are made longer, so that a url with many words does
not bring all their combinations.  An index from each word to the rules that need it
finds the rules of a url: those of which it holds as many words as they have.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.tables import stored

ALLOW, BLOCK = "allow", "block"

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class Listed(NamedTuple):
    """A verdict on a host with all its subdomains, for paths that start with ``path``."""

    verdict: str
    host: str
    path: str


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, in lower case (none or null: empty)."""
    return F.translate(F.coalesce(F.regexp_extract(url, _PARTS, 1), F.lit("")), _UPPER, _LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a query or fragment (none or null: empty)."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def listed_rule(host: Column, path: Column, rules: Sequence[Listed]) -> Column:
    """``(rule, verdict)`` of the longest rule that fits, of equally long ones that with the longer host; else null."""
    fits = [
        F.when(
            ((host == rule.host) | host.endswith(f".{rule.host}")) & path.startswith(rule.path),
            F.struct(F.lit(rule.host + rule.path).alias("rule"), F.lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: (len(rule.host + rule.path), len(rule.host)), reverse=True)
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule: string, verdict: string>"))


def url_words(host: Column, path: Column) -> Column:
    """The distinct words of a url: parts of its host as ``example.``, parts of its path as ``/en``."""
    parts = lambda text, pattern, mark: F.transform(F.filter(F.split(text, pattern), lambda part: part != ""), mark)
    of_host = parts(host, r"\.", lambda part: F.concat(part, F.lit(".")))
    of_path = parts(F.lower(path), r"[^\p{L}\p{N}]+", lambda part: F.concat(F.lit("/"), part))
    return F.array_distinct(F.concat(of_host, of_path))


def mine_rules(judged: DataFrame, support: float = 0.001, confidence: float = 0.9, least: int = 10) -> DataFrame:
    """Rules ``(word, needs, verdict, confidence, support)`` from urls given by their ``words`` and ``verdict``.

    A rule's verdict is that of at least ``support`` of the urls, and of ``least``
    urls, that hold all the words it ``needs``, and of at least ``confidence`` of
    those that do; ``word`` is the rarest of them.  All words of a url count,
    however many it has.  No urls give no rules.
    """
    judged = judged.where(F.col("verdict").isNotNull())
    total = judged.count()
    enough = max(least, support * total)
    held = judged.select("place", "verdict", F.explode("words").alias("word")).select("place", "verdict", F.array("word").alias("needs"))
    levels = [_counted(held, enough)]
    while not (unsure := levels[-1].where("most < seen").select("needs", "seen").distinct()).isEmpty():
        held = stored(_one_word_more(held.join(F.broadcast(unsure), "needs")), "combinations")
        levels.append(stored(_narrower(_counted(held, enough), unsure), "narrower"))

    sure = F.col("said") / F.col("seen")
    counts = reduce(DataFrame.union, levels).where((F.col("said") >= enough) & (sure >= confidence))
    rules = stored(counts.select("needs", "verdict", sure.alias("confidence"), (F.col("said") / total).alias("support")), "mined-rules")
    single = levels[0].select(F.col("needs")[0].alias("word"), "seen").distinct()
    words = rules.select("needs", "verdict", F.explode("needs").alias("word")).join(single, "word")
    index = words.groupBy("needs", "verdict").agg(F.min_by("word", F.struct("seen", "word")).alias("word"))
    return _telling(rules).join(index, ["needs", "verdict"]).select("word", "needs", "verdict", "confidence", "support")


def _counted(held: DataFrame, enough: float) -> DataFrame:
    """How many urls with a combination have each verdict (``said``), the most of these, and all urls with it (``seen``)."""
    said = held.groupBy("needs", "verdict").agg(F.count("*").alias("said"))
    same = Window.partitionBy("needs")
    counts = said.select("*", F.max("said").over(same).alias("most"), F.sum("said").over(same).alias("seen"))
    return stored(counts.where(F.col("most") >= enough), "counted")


def _one_word_more(held: DataFrame) -> DataFrame:
    """The combinations in a url that join two of its combinations which differ in their last word only."""
    stem = F.slice("needs", 1, F.size("needs") - 1).alias("stem")
    last = F.sort_array(F.collect_list(F.element_at("needs", -1))).alias("last")
    ends = held.groupBy("place", "verdict", stem).agg(last)
    pairs = ends.select("*", F.posexplode("last").alias("at", "word"))
    later = F.explode(F.slice("last", F.col("at") + 2, F.size("last"))).alias("next")
    return pairs.select("place", "verdict", "stem", "word", later).select("place", "verdict", F.concat("stem", F.array("word", "next")).alias("needs"))


def _narrower(counts: DataFrame, unsure: DataFrame) -> DataFrame:
    """Combinations that fit fewer urls than each of those with a word less, which must all be unsure.

    The others say no more than a shorter one does, and neither does any longer
    combination that holds them.
    """
    fewer = F.explode(F.transform("needs", lambda word: F.array_remove("needs", word))).alias("fewer")
    around = unsure.select(F.col("needs").alias("fewer"), F.col("seen").alias("around"))
    parts = counts.select("needs", "seen", fewer).distinct().join(around, "fewer").where("around > seen")
    telling = parts.groupBy("needs").agg(F.count("*").alias("parts")).where(F.col("parts") == F.size("needs"))
    return counts.join(telling, "needs", "left_semi")


def _telling(rules: DataFrame) -> DataFrame:
    """Rules without those that need a word more than another of the same verdict, but are no surer."""
    fewer = F.transform("needs", lambda word: F.array_remove("needs", word))
    shorter = rules.select(F.col("needs").alias("longer"), "verdict", "confidence", F.explode(fewer).alias("needs"))
    surer = shorter.join(rules.select("needs", "verdict", F.col("confidence").alias("known")), ["needs", "verdict"])
    idle = surer.where("known >= confidence").select(F.col("longer").alias("needs"), "verdict")
    return rules.join(idle, ["needs", "verdict"], "left_anti")


def matched_verdicts(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``(place, learned)``: the verdict of the rules that fit a url, for the urls that some rule fits.

    A url meets a rule under the rule's rarest word and must hold all others.
    The surest rule decides, of equally sure ones that with more support, then
    ``block`` before ``allow``.
    """
    hits = urls.select("place", "words", F.explode("words").alias("word")).join(rules, "word")
    whole = hits.where(F.size(F.array_except("needs", "words")) == 0)
    return whole.groupBy("place").agg(F.max_by("verdict", F.struct("confidence", "support", "verdict")).alias("learned"))


def judge_urls(
    pages: DataFrame, rules: Sequence[Listed], page_id: str = "page_id", url: str = "url",
    support: float = 0.001, confidence: float = 0.9, otherwise: str = ALLOW,
) -> DataFrame:
    """A verdict on every url: the listed rule's, else that of a learned rule, else ``otherwise``.

    The urls that ``rules`` decide are what the others are learned from.
    Returns ``page_id``, ``host``, ``path``, ``rule`` (the listed rule as host
    and path, else null) and ``verdict``.  A null url, or one without ``://``,
    has an empty host and path, and no rule fits it.  Repeated rows and null
    ids stay rows of their own.  An empty table gives an empty result; other
    columns are not read.
    """
    parts = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    host, path = F.col("host"), F.col("path")
    urls = stored(
        parts.select("*", listed_rule(host, path, rules).alias("listed"), url_words(host, path).alias("words"))
        .select(F.monotonically_increasing_id().alias("place"), "page_id", "host", "path", "listed.*", "words"),
        "urls",
    )
    learned = matched_verdicts(urls.where("verdict is null"), stored(mine_rules(urls, support, confidence), "rules"))
    verdict = F.coalesce("verdict", "learned", F.lit(otherwise)).alias("verdict")
    return urls.join(learned, "place", "left").select("page_id", "host", "path", "rule", verdict)
