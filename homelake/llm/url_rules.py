"""URL allow and block rules, looked up by their rarest literal token.

A rule is a host and the start of a path. Comparing every URL with every rule
costs their product, so rules are indexed: each is filed under the one of its
tokens that the fewest URLs contain. A URL fetches the rules filed under its
own tokens, and only those run their regular expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homelake.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """``verdict`` (allow or block) for URLs on ``host`` and its subdomains
    whose path starts with ``path``. An empty host fits every host.

    ``contains`` is a regular expression that must also occur in host and
    path; ``words`` are literal tokens that it cannot match without.
    """

    verdict: str
    host: str = ""
    path: str = ""
    contains: str = ""
    words: tuple[str, ...] = ()

    @property
    def text(self) -> str:
        return f"{self.host}{self.path}"

    @property
    def pattern(self) -> str:
        """Matches host and path, joined by ``#``, which neither can hold."""
        host = rf"(?:[^#]*\.)?{re.escape(self.host)}" if self.host else "[^#]*"
        seen = rf"(?=(?s:.*)(?i:{self.contains}))" if self.contains else ""
        return rf"^{seen}{host}#{re.escape(self.path)}"

    @property
    def tokens(self) -> list[str]:
        """Tokens that every fitting URL has whole: the host's, and the path's
        but for a last one that may go on."""
        whole = re.split(r"[^a-z0-9]+", self.host.lower())
        whole += re.split(r"[^a-z0-9]+", self.path.lower())[:-1]
        return sorted({*whole, *self.words} - {""})


SITE_RULES = [
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
]

#: Words of sites that hold no usable text, by kind.
JUNK_WORDS = {
    "gambling": ["bet", "bets", "betting", "casino", "casinos", "gambling", "jackpot", "poker"],
    "advertising": ["ads", "adserver", "adservers", "clickbait", "popunder", "spam"],
    "adult": ["escorts", "porn", "porno", "xxx"],
    "drugs": ["cialis", "pills", "viagra"],
    "piracy and malware": ["keygen", "malware", "torrent", "torrents", "warez"],
}

#: Rules for URLs that no site rule fits.
JUNK_RULES = [Rule("block", contains=f"(?<![a-z0-9]){word}(?![a-z0-9])", words=(word,)) for words in JUNK_WORDS.values() for word in words]


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with
    A-Z lower-cased; empty for a null or a text without ``://``."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, rules: list[Rule], otherwise: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """One row per page: id, ``host``, ``path``, ``rule`` and ``verdict``.

    Of the fitting ``rules`` the longest decides (of equally long ones, that
    with the longer host, then the first by text). Where none fits, ``rule`` is
    null and the verdict is block if one of ``otherwise`` that blocks fits,
    else allow.

    A null URL, or one without ``://``, has an empty host and path, which only
    rules without either fit. Equal URLs are judged once and every page that
    has one gets the verdict, repeated rows and null ids included. Other
    columns are ignored; an empty table gives an empty result.
    """
    spark = pages.sparkSession
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    places = parts.select("host", "path").distinct()
    # The empty token holds the rules that have no literal token of their own.
    own = F.split(F.lower(F.concat_ws("/", "host", "path")), "[^a-z0-9]+")
    words = places.withColumn("token", F.explode(F.array_distinct(F.concat(own, F.array(F.lit(""))))))

    listed = [(n, r.verdict, r.text, len(r.host), r.pattern, n < len(rules), r.tokens or [""]) for n, r in enumerate([*rules, *otherwise])]
    schema = "rule_no int, verdict string, rule string, host_length int, pattern string, named boolean, tokens array<string>"
    table = spark.createDataFrame(listed, schema)
    literals = table.select("rule_no", F.explode("tokens").alias("token"))
    counts = words.join(F.broadcast(literals.select("token").distinct()), "token").groupBy("token").agg(F.count("*").alias("urls"))
    rarest = (
        literals.join(counts, "token", "left")
        .groupBy("rule_no")
        .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token"))
    )
    # As long as the caller's list of rules, however many pages there are.
    index = F.broadcast(table.drop("tokens").join(rarest, "rule_no"))
    fits = words.join(index, "token").filter(F.expr("rlike(concat(host, '#', path), pattern)"))
    order = F.struct(-F.length("rule"), -F.col("host_length"), F.col("rule"), F.col("rule_no"))
    judged = fits.groupBy("host", "path").agg(
        F.min_by(F.struct("rule", "verdict"), F.when(F.col("named"), order)).alias("site"),
        F.bool_or(~F.col("named") & (F.col("verdict") == "block")).alias("junk"),
    )
    return parts.join(judged, ["host", "path"], "left").select(
        id_col, "host", "path", F.col("site.rule").alias("rule"),
        F.coalesce("site.verdict", F.when(F.col("junk"), "block").otherwise("allow")).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled page with its host, path, deciding rule and verdict."""
    return judge_urls(read_table(spark, tables_dir, "pages"), SITE_RULES, JUNK_RULES)
