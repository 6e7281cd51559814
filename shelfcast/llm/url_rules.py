"""Allow and block rules for URLs, looked up by their rarest literal token."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rules are broadcast as an index, so their number is bounded.
MOST_RULES = 200_000


class SiteRule(NamedTuple):
    """Covers ``host``, its subdomains and every path that starts with ``path``."""

    host: str
    path: str
    verdict: str


class PatternRule(NamedTuple):
    """Blocks URLs that match a regular expression; every match holds the words of ``literal``.

    With ``inside``, ``literal`` is one word that may also be part of a longer one.
    """

    pattern: str
    literal: str
    inside: bool = False


SITE_RULES = (
    SiteRule("com", "/", "allow"),
    SiteRule("www.example.com", "/en/", "allow"),
    SiteRule("example.com", "/en/", "block"),
    SiteRule("net", "/es/", "block"),
    SiteRule("net", "/fr/", "block"),
)
# Unwanted sites by category. ``words`` stand alone in the host, ``parts`` may begin, end or lie in a longer word,
# ``pairs`` are any of the first words followed by any of the second, and ``paths`` are whole folders or pages.
# Words that harmless hosts share carry the exceptions of HARMLESS.
CATEGORIES = {
    "adult": {
        "words": "adult adults xxx sex nsfw escorts milf milfs erotic erotica nudes fetish camgirls",
        "parts": "porn hentai xvideo sexcam sexchat sextube camgirl",
        "pairs": (),
        "paths": "porn porno xxx hentai nsfw escorts",
    },
    "gambling": {
        "words": "bet bets betting gamble roulette blackjack baccarat bingo lottery lotto bookmaker bookmakers",
        "parts": "casino gambling sportsbook sportsbet jackpot poker",
        "pairs": (("online free best win lucky", "slot slots"),),
        "paths": "casino casinos gambling betting sportsbook poker roulette blackjack",
    },
    "pills": {
        "words": "cialis",
        "parts": "viagra levitra kamagra sildenafil tadalafil",
        "pairs": (("cheap buy discount generic order", "pill pills med meds drugs tablets pharmacy"),),
        "paths": "viagra cialis levitra kamagra",
    },
    "tracking": {
        "words": "ads adserver adservice adtrack adtracker adtracking adclick clicktrack clicktracker popunder popads",
        "parts": "doubleclick",
        "pairs": (("ad click pixel", "track tracker tracking server service click"),),
        "paths": "adserver adclick pagead popunder",
    },
    "link spam": {
        "words": "",
        "parts": "backlinks linkfarm spamfarm linkexchange",
        "pairs": (("link links spam seo", "farm farms exchange"), ("buy cheap free", "links followers traffic likes")),
        "paths": "backlinks linkfarm linkexchange",
    },
}
_CARE = "educat|learn|litera|school|colleg|class|care|social|health|support|protect|safeguard|service|autis|adhd"
HARMLESS = {
    "adult": (r"(?<!young[-_.])", rf"(?![-_.]?({_CARE}|fiction|books))"),
    "adults": (r"(?<!young[-_.])", rf"(?![-_.]?({_CARE}))"),
    "sex": ("", rf"(?![-_.]?({_CARE}|ed\b|offen|discrim|equal|differ|work|traffick))"),
    "porn": ("", "(?!ic)"),  # Pornic and Pornichet are towns
}


def category_rules(categories: dict[str, dict] = CATEGORIES) -> tuple[PatternRule, ...]:
    """Pattern rules for the words of every category, in the host or as a part of the path."""
    start = r"(?s)^(?:(?!://).)*://[^/?#]*"  # the first host only, not one in a query
    alone, ends = "(?<![a-z0-9])", "(?![a-z0-9])"
    rules = []
    for lists in categories.values():
        for word in lists["words"].split():
            before, after = HARMLESS.get(word, ("", ""))
            rules.append(PatternRule(f"{start}{alone}{before}{word}{ends}{after}", word))
        for word in lists["parts"].split():
            before, after = HARMLESS.get(word, ("", ""))
            rules.append(PatternRule(f"{start}{before}{word}{after}", word, True))
        rules += [PatternRule(f"{start}{alone}{first}[-_.]{second}{ends}", f"{first} {second}")
                  for firsts, seconds in lists["pairs"] for first in firsts.split() for second in seconds.split()]
        rules += [PatternRule(rf"{start}[^?#]*/{word}(?=[/?#]|$)", word) for word in lists["paths"].split()]
    return tuple(rules)


PATTERN_RULES = category_rules()


def _tokens(text: Column) -> Column:
    """Distinct runs of ASCII letters and digits, in lower case."""
    return F.array_distinct(F.array_remove(F.split(F.lower(text), "[^a-z0-9]+"), ""))


def _rule_rows(sites: Iterable[SiteRule], patterns: Iterable[PatternRule]) -> list[tuple]:
    """(text, verdict, priority, regular expression, literal text); longer site rules go first."""
    rows = [(site.host + site.path, site.verdict, len(site.host) + len(site.path),
             rf"(?s)^(?:(?!://).)*://(?i:([^/?#]*\.)?{re.escape(site.host)})(?=[/?#]|$){re.escape(site.path)}",
             f"{site.host} {site.path}")
            for site in sites]
    rows += [(None, "block", 0, f"(?i){rule.pattern}", rule.literal) for rule in patterns]
    if len(rows) > MOST_RULES:
        raise ValueError(f"{len(rows)} rules; at most {MOST_RULES} fit the broadcast index")
    return rows


def judge_urls(pages: DataFrame, sites: Iterable[SiteRule] = SITE_RULES,
               patterns: Iterable[PatternRule] = PATTERN_RULES) -> DataFrame:
    """Give every page its verdict: ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``.

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or the end, A-Z in
    lower case; the path goes on to ``?``, ``#`` or the end. Both are empty for a null URL and
    one without ``://``. The longest site rule that fits decides and is named in ``rule``;
    without one, a URL is blocked if any pattern matches, and allowed otherwise.

    Each rule is filed under the token of its literal text that the fewest URLs contain. The
    tokens of a URL fetch the rules filed under them, and only those run their expressions.
    Words that may be part of a longer one are looked for in the whole URL and count as its tokens.
    Every distinct URL is judged once.
    """
    spark, patterns = pages.sparkSession, list(patterns)
    rules = spark.createDataFrame(
        _rule_rows(sites, patterns), "rule string, verdict string, priority int, pattern string, literal string")
    urls = pages.select("url").where("url is not null").distinct()
    words = _tokens(F.col("url"))
    if inside := sorted({rule.literal.lower() for rule in patterns if rule.inside}):
        words = F.array_union(words, F.filter(F.array(*map(F.lit, inside)), lambda word: F.contains(F.lower("url"), word)))
    tokens = urls.select("url", F.explode_outer(words).alias("token"))
    filed = rules.withColumn("token", F.explode_outer(_tokens(F.col("literal"))))
    frequency = (tokens.join(F.broadcast(filed.select("token").distinct()), "token")
                 .groupBy("token").agg(F.count("*").alias("urls")))
    index = (filed.join(frequency, "token", "left").groupBy("rule", "verdict", "priority", "pattern")
             .agg(F.min_by("token", F.struct(F.coalesce("urls", F.lit(0)), "token")).alias("token")))
    fits = (tokens.join(F.broadcast(index), "token").where(F.expr("url rlike pattern"))
            .groupBy("url").agg(F.max(F.struct("priority", "rule", "verdict")).alias("best")))
    url = F.coalesce("url", F.lit(""))
    after = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    host = F.regexp_extract(after, r"(?s)^([^/?#]*)", 1)
    return (pages.select("page_id", "url").join(fits, "url", "left")
            .select("page_id", "url", F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
                    F.regexp_extract(after, r"(?s)^[^/?#]*([^?#]*)", 1).alias("path"),
                    F.col("best.rule").alias("rule"), F.coalesce("best.verdict", F.lit("allow")).alias("verdict")))
