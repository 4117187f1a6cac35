"""Allow or block URLs with rules indexed by their rarest token, using only DataFrame operations.

Patterns use browser filter list syntax. They are matched against a URL's *address*: its
lower-cased host and everything after it.

======  ================================================================
``||``  at the start: the host, or any of its subdomains, begins here
``|``   at the start or the end: the address begins or ends here
``*``   any characters
``^``   a separator (anything but letters, digits and ``_.%-``), or the end
======  ================================================================

A token is a maximal run of ASCII letters and digits. Some runs in a pattern must appear as complete
tokens in every address it matches. Each rule is indexed by the one that occurs in the fewest URLs,
so a URL is only tested against the regexes of the few rules indexed by its own tokens.
"""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from doorstep.llm.columns import ascii_lower
from doorstep.llm.tables import BROADCAST_BYTES, salted_join, materialize_with_size

ALLOW, BLOCK = "allow", "block"

# Added to every URL's tokens. Rules with no complete token are indexed under it.
_CATCH_ALL_TOKEN = ""
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)(([^?#]*).*)"
_RULE_TYPE = "struct<name: string, pattern: string, verdict: string, priority: int, match_case: boolean>"


class Rule(NamedTuple):
    name: str
    pattern: str
    verdict: str = BLOCK
    priority: int = 0
    match_case: bool = False


def site_rule(verdict: str, host: str, path: str, priority: int = 1) -> Rule:
    """Build a rule matching paths that start with ``path`` on a host and all its subdomains."""
    return Rule(
        host + path, f"||{host.lower()}{path}", verdict, priority, match_case=True
    )


# URLs that rarely contain useful training text.
NON_CONTENT_RULES = (
    Rule("advertising host", "||ads."),
    Rule("advertising path", "/adserver/"),
    Rule("tracking pixel", "/pixel.gif^"),
    Rule("sign-in page", "/login^"),
    Rule("sign-in script", "/wp-login.php^"),
    Rule("shopping cart", "/cart^"),
    Rule("search results", "/search?*q="),
    Rule("session in address", "^sessionid="),
    Rule("comment reply", "^replytocom="),
    Rule("executable", ".exe|"),
    Rule("gambling", "^casino^"),
    Rule("help on signing in", "/help/*/login^", ALLOW),
)


def create_rule_table(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a DataFrame from a short rule list. Read long lists from files with the same schema."""
    rows = [F.struct(*map(F.lit, rule)).cast(_RULE_TYPE) for rule in rules]
    return spark.range(1).select(F.inline(F.array(*rows).cast(f"array<{_RULE_TYPE}>")))


def apply_url_rules(
    pages: DataFrame,
    rules: DataFrame,
    default: str = ALLOW,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Find the best matching :class:`Rule` for each distinct row of ``pages(page_id, url)``.

    The result has ``page_id``, ``url``, ``host``, ``path``, ``rule`` (its name), ``priority`` and
    ``verdict``. Matching rules are ranked by highest priority, then longest pattern, then allow
    over block, then name. If no rule matches, the verdict is ``default``.

    The host extends from the first ``://`` to ``/``, ``?`` or ``#``, and the path from there to
    ``?`` or ``#``. Both are empty for a null URL or one without ``://``. Long URLs are not
    truncated. Rules with a null pattern or verdict are ignored. Empty ``pages`` returns no rows,
    and empty ``rules`` gives every page the default verdict.
    """
    urls = _parse_urls(pages)
    rule_index, index_bytes = materialize_with_size(
        index_rules(rules, pages, broadcast_bytes), "url-rules"
    )
    url_tokens = urls.withColumn(
        "token", F.explode(F.array_append(_tokenize_url("address"), _CATCH_ALL_TOKEN))
    )
    if index_bytes <= broadcast_bytes:
        candidates = url_tokens.join(F.broadcast(rule_index), "token", "left")
    else:
        candidates = salted_join(
            url_tokens, rule_index, "token", spread_by="page_id", how="left"
        )

    precedence = F.struct(
        -F.col("priority"), -F.length("pattern"), "verdict", "name", "priority"
    )
    match_precedence = F.when(F.regexp_instr("address", F.col("regex")) > 0, precedence)
    return (
        candidates.groupBy("page_id", "url", "host", "path")
        .agg(F.min(match_precedence).alias("best"))
        .select(
            "page_id",
            "url",
            "host",
            "path",
            F.col("best.name").alias("rule"),
            "best.priority",
            F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
        )
    )


def index_rules(
    rules: DataFrame, pages: DataFrame, broadcast_bytes: int = BROADCAST_BYTES
) -> DataFrame:
    """Return each rule with its ``regex`` and its least frequent ``token`` across all page URLs.

    Ties are broken by longest token, then lexicographic order.
    """
    valid_rules = rules.dropna(subset=["pattern", "verdict"]).select(
        "name",
        "pattern",
        "verdict",
        F.coalesce(F.col("priority").cast("long"), F.lit(0)).alias("priority"),
        _pattern_to_regex(F.col("pattern"), F.col("match_case")).alias("regex"),
    )
    rule_tokens = valid_rules.withColumn(
        "token", F.explode(_extract_complete_tokens(F.col("pattern")))
    )
    url_tokens = _parse_urls(pages).select(
        F.explode(_tokenize_url("address")).alias("token")
    )
    distinct_tokens, size_bytes = materialize_with_size(
        rule_tokens.select("token").distinct(), "rule-tokens"
    )
    if size_bytes <= broadcast_bytes:
        url_tokens = url_tokens.join(F.broadcast(distinct_tokens), "token", "left_semi")
    sort_key = F.struct(F.coalesce("count", F.lit(0)), -F.length("token"), "token")
    return (
        rule_tokens.join(url_tokens.groupBy("token").count(), "token", "left")
        .groupBy(valid_rules.columns)
        .agg(F.min(sort_key)["token"].alias("token"))
    )


def _parse_urls(pages: DataFrame) -> DataFrame:
    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    host, after_host, path = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    return pages.select(
        "page_id",
        "url",
        ascii_lower(host).alias("host"),
        path.alias("path"),
        F.concat(ascii_lower(host), after_host).alias("address"),
    )


def _tokenize_url(address_col: str) -> Column:
    tokens = F.regexp_extract_all(
        ascii_lower(F.col(address_col)), F.lit("[a-z0-9]+"), 0
    )
    return F.array_distinct(tokens)


def _extract_complete_tokens(pattern: Column) -> Column:
    """Return tokens not adjacent to a wildcard or unanchored end, or else the catch-all token."""
    token_regex = F.lit("(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])")
    tokens = F.regexp_extract_all(ascii_lower(pattern), token_regex, 0)
    return F.when(F.size(tokens) > 0, tokens).otherwise(
        F.array(F.lit(_CATCH_ALL_TOKEN))
    )


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    start_anchor, body, end_anchor = (
        F.regexp_extract(pattern, r"(?s)\A(\|{0,2})(.*?)(\|?)\z", group)
        for group in (1, 2, 3)
    )
    body = F.regexp_replace(body, r"[\p{Punct}&&[^*^]]", r"\\$0")
    body = F.regexp_replace(
        F.regexp_replace(body, r"\*+", ".*"), r"\^", r"(?:[^\\w.%-]|\\z)"
    )
    return F.concat(
        F.when(match_case, "(?s)").otherwise("(?si)"),
        F.when(start_anchor == "||", r"\A(?:[^/?#]*\.)?")
        .when(start_anchor == "|", r"\A")
        .otherwise(""),
        body,
        F.when(end_anchor == "|", r"\z").otherwise(""),
    )
