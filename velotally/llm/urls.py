"""URL filtering against large allow and block lists, using only built-in Spark functions.

Each rule is compiled to a regular expression and the literal *tokens* that any matching URL must contain. The rule is
indexed by its least frequent token among the URLs. URLs are then joined to rules on token, so only the candidate
rules' expressions are evaluated. A rule with no required token is indexed by the empty token, which every URL has.

Site rules take precedence over pattern rules. Within a kind the longest rule wins, and ties go to ``block``.
URLs are never truncated, and an empty table produces an empty result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    explode,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    translate,
    when,
    zeroifnull,
)

from velotally.llm.tables import store
from velotally.operators.joins import join_lookup

SITE, PATTERN = "site", "pattern"
ALLOW, BLOCK = "allow", "block"

# Capture groups: host, path, and the remainder (query and fragment).
_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"
_ANY_SUBDOMAIN = r"\A(?:[^/?#]*\.)?"
_SEPARATOR = r"(?:[\x00-\x7F&&[^A-Za-z0-9]]|\z)"


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build site rules from rows of ``host``, ``path`` and ``verdict``.

    A rule matches its host and all subdomains (case-insensitive) if its path is a prefix of the URL's (case-sensitive).
    A null path is treated as empty, and rows without a host are dropped.
    """
    host = _ascii_lower(col("host"))
    path = coalesce("path", lit(""))
    return sites.where(col("host") != "").select(
        lit(SITE).alias("kind"),
        concat(host, path).alias("rule"),
        "verdict",
        concat(
            lit(_ANY_SUBDOMAIN),
            _escape_regex(host),
            lit(r"(?![^/?#])"),
            _escape_regex(path),
        ).alias("regex"),
        _extract_complete_tokens(concat(lit("."), host, lit("/"), path)).alias(
            "tokens"
        ),
    )


def build_pattern_rules(patterns: DataFrame) -> DataFrame:
    """Build pattern rules from rows of ``pattern`` and ``verdict``, in Adblock filter syntax.

    Patterns are matched case-insensitively anywhere after ``://``. ``*`` matches any text, and ``^`` matches the end of
    the URL or a non-alphanumeric ASCII character. A leading ``||`` anchors the pattern to the start of the host or of
    one of its labels, and a trailing ``|`` anchors it to the end. Null and empty patterns are dropped.
    """
    pattern = col("pattern")
    has_domain_anchor = pattern.startswith("||")
    has_end_anchor = pattern.endswith("|")
    body = regexp_replace(pattern, r"\A\|\||\|\z", "")
    regex = replace(_escape_regex(body, keep="*^"), lit("*"), lit(".*"))
    regex = replace(regex, lit("^"), lit(_SEPARATOR))

    def add_anchors(prefix: str, text: Column, suffix: str) -> Column:
        return concat(
            when(has_domain_anchor, prefix).otherwise(""),
            text,
            when(has_end_anchor, suffix).otherwise(""),
        )

    return patterns.where(pattern != "").select(
        lit(PATTERN).alias("kind"),
        pattern.alias("rule"),
        "verdict",
        concat(lit("(?is)"), add_anchors(_ANY_SUBDOMAIN, regex, r"\z")).alias("regex"),
        _extract_complete_tokens(add_anchors("^", body, "^")).alias("tokens"),
    )


def index_rules(rules: DataFrame, pages: DataFrame) -> DataFrame:
    """Index each distinct rule by its least frequent ``token`` in the URLs of ``pages``, and materialize the result.

    Ties go to the longer token. A rule whose verdict is neither ``allow`` nor ``block`` is ignored.
    """
    frequencies = _with_tokens(pages).groupBy("token").agg(count("*").alias("n_urls"))
    tokens = when(size("tokens") > 0, col("tokens")).otherwise(array(lit("")))
    rarest_token = F.min(struct(zeroifnull("n_urls"), -length("token"), "token"))[
        "token"
    ]
    return store(
        rules.where(col("verdict").isin(ALLOW, BLOCK))
        .withColumn("token", explode(tokens))
        .join(frequencies, "token", "left")
        .groupBy("kind", "rule", "verdict", "regex")
        .agg(rarest_token.alias("token")),
        "url_rule_index",
    )


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW
) -> DataFrame:
    """Return ``host``, ``path``, best matching ``rule``, ``kind`` and ``verdict`` per distinct ``page_id`` and ``url``.

    The host runs from the first ``://`` to ``/``, ``?`` or ``#`` and is ASCII-lowercased; the path follows it up to
    ``?`` or ``#``. Both are empty if the URL is null or has no ``://``. If no rule matches, ``rule`` and ``kind``
    are null and the verdict is ``default``. A null id is treated like any other id; other columns are ignored.
    """
    priority = struct(
        col("kind") == SITE,
        length("rule"),
        col("verdict") == BLOCK,
        "rule",
        "kind",
        "verdict",
    )
    best_match = F.max(when(regexp_like("subject", "regex"), priority))
    verdict = coalesce("best.verdict", lit(default)).alias("verdict")
    return (
        join_lookup(_with_tokens(pages), index_rules(rules, pages), ["token"])
        .where(col("regex").isNotNull() | (col("token") == ""))
        .groupBy("page_id", "url")
        .agg(best_match.alias("best"))
        .select(
            "page_id",
            "url",
            _extract_host().alias("host"),
            _extract_url_part(2).alias("path"),
            "best.rule",
            "best.kind",
            verdict,
        )
    )


def _with_tokens(pages: DataFrame) -> DataFrame:
    """Explode each page into one row per distinct ``token`` of its ``subject``, the URL from the host onwards."""
    tokens = array_distinct(
        array_append(split(_ascii_lower(col("subject")), "[^a-z0-9]+"), "")
    )
    normalized_urls = pages.select(
        "page_id",
        "url",
        concat(_extract_host(), _extract_url_part(2), _extract_url_part(3)).alias(
            "subject"
        ),
    )
    return normalized_urls.withColumn("token", explode(tokens))


def _extract_url_part(group_index: int) -> Column:
    return regexp_extract(coalesce("url", lit("")), _URL_PARTS_PATTERN, group_index)


def _extract_host() -> Column:
    return _ascii_lower(_extract_url_part(1))


def _ascii_lower(text: Column) -> Column:
    return translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _escape_regex(text: Column, keep: str = "") -> Column:
    """Escape regex metacharacters in ``text``, except for the characters in ``keep``."""
    return regexp_replace(text, rf"[\p{{Punct}}&&[^_{keep}]]", r"\\$0")


def _extract_complete_tokens(literal: Column) -> Column:
    """Extract tokens delimited on both sides. One next to a wildcard or unanchored end may be part of a longer one."""
    return regexp_extract_all(
        _ascii_lower(literal), lit(r"(?<=[^a-z0-9*])[a-z0-9]+(?=[^a-z0-9*])"), 0
    )
