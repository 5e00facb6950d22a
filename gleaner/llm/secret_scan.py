"""Detects and redacts credentials using only Spark SQL functions.

A credential has up to three parts: an identifier, a secret and the endpoint they grant access to.
Strong matches are conclusive on their own and are always reported. Weak matches, such as a user
name, a short password or a URL, are common in harmless text, so they are reported only when a join
finds a complementary match in the same paragraph: a weak secret needs an identifier or an endpoint,
and those need a secret. Distance is ignored unless ``reach`` sets a maximum in characters.

Texts are scanned in full. Null and empty texts have no findings and are left unchanged. Rows with
null or duplicate ids each get their own result. Other columns do not affect the scan, and empty
input returns an empty result.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gleaner.llm.corpus import with_doc_key, replace_text
from gleaner.llm.key_filter import bloom_filter_join
from gleaner.llm.spans import bytes_in, span, complement_spans
from gleaner.operators.layout import evaluate_once, repartition_if_needed
from gleaner.storage import materialize_as_table

IDENTIFIER = "identifier"
SECRET = "secret"
ENDPOINT = "endpoint"


class DetectionRule(NamedTuple):
    """A rule matching ``label`` followed by ``value``, where only ``value`` is the credential part.

    Both are Java regexes without capturing groups. Matches are leftmost and non-overlapping. A
    value is strong if it has at least ``strong_from`` characters, and otherwise weak if it has at
    least ``weak_from``. None disables that level.
    """

    kind: str
    role: str
    label: str
    value: str
    strong_from: int | None = None
    weak_from: int | None = None


_ASSIGNMENT_PATTERN = r"""["']?\x20*[:=]\x20*["']?"""
_TOKEN_PATTERN = "[A-Za-z0-9+/_.=-]+"

# Default detection rules. Findings with the same start offset are listed in this order.
RULES = (
    DetectionRule(
        "assign",
        SECRET,
        f"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}",
        _TOKEN_PATTERN,
        8,
        4,
    ),
    DetectionRule("access", IDENTIFIER, "", "AKIA[A-Z0-9]+", strong_from=16),
    DetectionRule("hex", SECRET, "", "[0-9a-f]{32,}", strong_from=32),
    DetectionRule("key", SECRET, "", "[A-Za-z0-9+/]{40,}={0,2}", weak_from=40),
    DetectionRule(
        "pass",
        SECRET,
        f"(?i:p(?:wd|ass|assphrase)){_ASSIGNMENT_PATTERN}",
        _TOKEN_PATTERN,
        weak_from=4,
    ),
    DetectionRule(
        "account",
        IDENTIFIER,
        f"(?i:user(?:_?name)?|login|client_?id|key_?id){_ASSIGNMENT_PATTERN}",
        "[A-Za-z0-9@_.-]+",
        weak_from=3,
    ),
    DetectionRule(
        "host",
        ENDPOINT,
        f"(?i:host|server){_ASSIGNMENT_PATTERN}",
        r"[\w-]+\.[\w.:-]*\w",
        weak_from=4,
    ),
    DetectionRule("url", ENDPOINT, "://", r"[\w.:@%-]*\w", weak_from=4),
)

_PARAGRAPH_BREAK = DetectionRule("break", "break", "", r"\n[\x20\t\r]*\n", weak_from=0)


def find_secrets(
    docs: DataFrame,
    reach: int | None = None,
    rules: Sequence[DetectionRule] = RULES,
    with_labels: bool = False,
) -> DataFrame:
    """Return each document's ``doc_id`` and its ``findings``, sorted by start and then rule order.

    A finding has ``start`` and an exclusive ``end`` in code points, ``role``, ``strong`` and
    ``kind`` (the rule's kind, prefixed with ``linked_`` for weak matches). Its span covers only the
    value, or the rule's full match if the finding is strong and ``with_labels`` is set.
    """
    joined_df = with_doc_key(docs).join(
        _scan_documents(docs, reach, rules, with_labels), "key", "left"
    )
    return joined_df.select(
        "doc_id", F.coalesce("findings", F.array()).alias("findings")
    )


def redact_secrets(
    docs: DataFrame,
    mask: str = "[REDACTED]",
    reach: int | None = None,
    rules: Sequence[DetectionRule] = RULES,
) -> DataFrame:
    """Return ``docs`` with each run of adjacent or overlapping findings replaced by one ``mask``."""
    joined_df = bloom_filter_join(
        with_doc_key(docs),
        materialize_as_table(_scan_documents(docs, reach, rules)),
        "left",
    )
    has_findings = F.col("findings").isNotNull()
    # Use fixed-width UTF-32: slicing UTF-8 by code point would rescan from the start for each slice.
    joined_df = evaluate_once(
        joined_df, wide=F.when(has_findings, F.encode("text", "UTF-32"))
    )

    def render_segment(gap: Column) -> Column:
        segment_bytes = bytes_in(F.col("wide"), span(gap["start"] * 4, gap["end"] * 4))
        text = F.decode(F.concat(F.lit(BOM_UTF32_BE), segment_bytes), "UTF-32")
        return F.concat_ws("", F.when(gap["start"] > 0, mask), text)

    segments = F.transform(
        complement_spans(F.col("findings"), F.length("text")), render_segment
    )
    trailing_mask = F.when(F.array_max("findings.end") == F.length("text"), mask)
    return replace_text(
        joined_df, has_findings, F.concat_ws("", segments, trailing_mask)
    )


def _scan_documents(
    docs: DataFrame,
    reach: int | None,
    rules: Sequence[DetectionRule],
    with_labels: bool = False,
) -> DataFrame:
    """Return ``key`` and ``findings`` for documents with at least one finding."""
    if reach is not None and reach < 1:
        raise ValueError("reach must be positive")
    matches_df = materialize_as_table(
        _parts(repartition_if_needed(with_doc_key(docs).select("key", "text")), rules)
    )
    confirmed_df = (
        _confirm_weak_matches(matches_df)
        if reach is None
        else _confirm_weak_matches_within(matches_df, reach)
    )
    confirmed_df = confirmed_df.withColumn("kind", F.concat(F.lit("linked_"), "kind"))
    finding = F.struct("start", "end", "kind", "role", "strong").alias("finding")
    sorted_findings = F.sort_array(F.collect_set(F.struct("start", "rule", finding)))
    start = F.col("label_start" if with_labels else "start")
    findings_df = (
        matches_df.filter("strong").withColumn("start", start).unionByName(confirmed_df)
    )
    return findings_df.groupBy("key").agg(sorted_findings["finding"].alias("findings"))


def _parts(texts: DataFrame, rules: Sequence[DetectionRule]) -> DataFrame:
    """Return one row per strong or weak match, with its paragraph index as ``scope``."""
    matches = F.concat(
        *(_find_rule_matches(rule, rule_idx) for rule_idx, rule in enumerate(rules))
    )
    matches_df = (
        evaluate_once(texts, matches=matches)
        .filter(F.size("matches") > 0)
        .select(
            "key",
            F.inline(
                F.concat("matches", _find_rule_matches(_PARAGRAPH_BREAK, len(rules)))
            ),
        )
        .distinct()
        .repartition("key")
    )
    is_break = F.col("rule") == len(rules)
    running_window = Window.partitionBy("key", "rule").orderBy("nth")
    return (
        matches_df.withColumn("end", F.sum("step").over(running_window))
        .withColumn("start", F.col("end") - F.col("length"))
        .withColumn("label_start", F.col("end") - F.col("whole_length"))
        .withColumn(
            "scope",
            F.count_if(is_break).over(Window.partitionBy("key").orderBy("start")),
        )
        .filter(~is_break & F.col("strong").isNotNull())
        .select(
            "key",
            "scope",
            "rule",
            "kind",
            "role",
            "strong",
            "label_start",
            "start",
            "end",
        )
    )


def _find_rule_matches(rule: DetectionRule, rule_idx: int) -> Column:
    """Find a rule's matches in ``text``, with ``step`` as the distance between consecutive ends.

    Spark returns the matched text but not its offset. Splitting on the same pattern gives the text
    between matches, so offsets can be recovered from a running sum of both lengths.
    """
    pattern = f"{rule.label}({rule.value})"
    raw_matches = F.arrays_zip(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", F.lit(pattern), 0).alias("whole"),
        F.regexp_extract_all("text", F.lit(pattern), 1).alias("value"),
    )

    def build_match_struct(match: Column, match_idx: Column) -> Column:
        length = F.length(match["value"])
        is_strong = F.when(length >= F.lit(rule.strong_from), True)
        return F.struct(
            F.lit(rule_idx).alias("rule"),
            F.lit(rule.kind).alias("kind"),
            F.lit(rule.role).alias("role"),
            is_strong.when(length >= F.lit(rule.weak_from), False).alias("strong"),
            match_idx.alias("nth"),
            (F.length(match["before"]) + F.length(match["whole"])).alias("step"),
            length.alias("length"),
            F.length(match["whole"]).alias("whole_length"),
        )

    matches = F.transform(
        F.filter(raw_matches, lambda match: match["whole"].isNotNull()),
        build_match_struct,
    )
    return F.when(F.col("text").rlike(pattern), matches).otherwise(F.array())


def _confirm_weak_matches(matches_df: DataFrame) -> DataFrame:
    """Return weak matches that have a complementary match in the same scope.

    A semi join avoids generating every pair of matches in a scope.
    """
    is_secret = F.col("role") == SECRET
    complements = matches_df.select(
        "key", "scope", (~is_secret).alias("for_secrets")
    ).distinct()
    weak_df = matches_df.filter(~F.col("strong")).withColumn("for_secrets", is_secret)
    return weak_df.join(complements, complements.columns, "left_semi").select(
        *matches_df.columns
    )


def _confirm_weak_matches_within(matches_df: DataFrame, reach: int) -> DataFrame:
    """Return weak matches that have a complementary match within ``reach`` in the same scope.

    The result may contain duplicates. Matches are joined on buckets of ``reach`` characters. A
    match's search range is wider than a bucket, so at most one of its ends falls inside any bucket.
    Checking each bucket's bounding interval is therefore enough, which avoids a pairwise join in
    paragraphs with many matches.
    """

    def explode_buckets(margin: int) -> Column:
        range_start = F.col("start") - margin
        range_end = F.col("end") + margin
        return F.explode(
            F.sequence(F.floor(range_start / reach), F.floor(range_end / reach))
        )

    is_secret = F.col("role") == SECRET
    join_keys = ["key", "scope", "bucket", "for_secrets"]
    bucket_bounds = (
        matches_df.withColumns(
            {"bucket": explode_buckets(0), "for_secrets": ~is_secret}
        )
        .groupBy(*join_keys)
        .agg(F.min("start").alias("hull_start"), F.max("end").alias("hull_end"))
    )
    return (
        matches_df.filter(~F.col("strong"))
        .withColumns({"bucket": explode_buckets(reach), "for_secrets": is_secret})
        .join(bucket_bounds, join_keys)
        .filter(F.col("hull_start") <= F.col("end") + reach)
        .filter(F.col("hull_end") >= F.col("start") - reach)
        .select(*matches_df.columns)
    )
