"""Incremental secret scanning across all file versions. Each distinct text is scanned once per rule version.

Texts are content-addressed by SHA-256. A ledger records which rule versions have scanned each blob and their
findings, so later scans only process new blobs, or existing blobs with new rules. It stores offsets, never secrets.
Implemented entirely with DataFrame operations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    flatten,
    inline,
    length,
    lit,
    regexp_extract,
    sha2,
    size,
    struct,
    when,
)

from claimtally.llm.frames import join_one_row_per_key, scratch, store, text_or_empty
from claimtally.llm.spans import Match, sort_spans, map_matches
from claimtally.operators.skew import find_hot_keys, lookup_join
from claimtally.sources.editions import OutputFolder

LEDGER_TABLE = "scanned_blobs"


@dataclass(frozen=True)
class Rule:
    """A Java regex whose capture ``group`` needs at least ``min_length`` characters. Every match contains ``hint``."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    hint: str | None = None

    @property
    def version(self) -> str:
        """A version derived from a hash of the rule's fields, so it never needs a manual bump."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def findings(self, text: Column) -> Column:
        def to_finding(match: Match) -> Column:
            meets_min_length = (
                length(regexp_extract(match.text, self.pattern, self.group))
                >= self.min_length
            )
            span = struct(
                lit(self.kind).alias("kind"),
                match.start.alias("start"),
                match.end.alias("end"),
            )
            return when(
                meets_min_length,
                struct(lit(self.version).alias("rule"), span.alias("span")),
            )

        return array_compact(map_matches(text, self.pattern, to_finding, self.hint))


# Assignments to credential-like names, long hexadecimal strings, and the published formats of common credentials.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    Rule("access", r"AKIA[A-Z0-9]{14,}", hint="AKIA"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*",
        hint="-----BEGIN ",
    ),
    Rule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}", hint=".eyJ"
    ),
    Rule("url_password", r"://[^\s:/@]++:[^\s/@]++@", hint="://"),
)


def _find_unscanned_blobs(
    blob_refs: DataFrame, ledger: OutputFolder, rules: Sequence[Rule]
) -> DataFrame:
    """Return each ``blob`` not yet scanned by every rule, with its pending rule versions in ``rules``."""
    blobs = blob_refs.select("blob").distinct()
    rule_versions = lit([rule.version for rule in rules])
    if LEDGER_TABLE not in ledger.current().table_names:
        return blobs.withColumn("rules", rule_versions)
    scanned = (
        ledger.read(LEDGER_TABLE)
        .groupBy("blob")
        .agg(flatten(collect_list("rules")).alias("seen"))
    )
    pending_rules = array_except(rule_versions, coalesce("seen", array()))
    return (
        blobs.join(scanned, "blob", "left")
        .select("blob", pending_rules.alias("rules"))
        .filter(size("rules") > 0)
    )


def _scan(texts: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    rule_findings = [
        when(
            array_contains("rules", rule.version), rule.findings(col("text"))
        ).otherwise(array())
        for rule in rules
    ]
    return texts.select("blob", "rules", concat(*rule_findings).alias("findings"))


def scan_for_secrets(
    versions: DataFrame, ledger_path: str | None = None, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Replace each row's ``text`` with its ``blob`` hash and its ``secrets`` (``kind``, ``start`` and ``end``).

    Other columns, such as the path and revision of the text, are passed through. Spans are in code points, end
    exclusive, sorted by start and then by rule order. A null text is treated as the empty blob.

    Reuse the same ``ledger_path`` folder to scan incrementally. Each scan is committed to the ledger atomically,
    and nothing is written if there is nothing new. Findings from rules no longer in use are excluded.
    """
    if not rules or len({rule.kind for rule in rules}) < len(rules):
        raise ValueError("Give at least one rule, and each kind only once.")
    spark = versions.sparkSession
    ledger = OutputFolder(spark, ledger_path)
    hashed = versions.withColumn("blob", sha2(text_or_empty(), 256))
    blob_refs = store(hashed.drop("text", "secrets"))
    with scratch(spark) as materialise:
        unscanned = materialise(_find_unscanned_blobs(blob_refs, ledger, rules))
        if not unscanned.isEmpty() or LEDGER_TABLE not in ledger.current().table_names:
            texts = join_one_row_per_key(
                hashed.select("blob", text_or_empty().alias("text")), unscanned, "blob"
            )
            with ledger.publish() as transaction:
                transaction.append(LEDGER_TABLE, _scan(texts, rules))

    findings = ledger.read(LEDGER_TABLE).select("blob", inline("findings"))
    active_findings = findings.filter(
        col("rule").isin([rule.version for rule in rules])
    )
    spans = sort_spans(collect_list("span"), [rule.kind for rule in rules])
    secrets_by_blob = active_findings.groupBy("blob").agg(spans.alias("secrets"))
    joined = lookup_join(
        blob_refs, secrets_by_blob, "blob", "left", find_hot_keys(blob_refs, "blob")
    )
    return joined.withColumn("secrets", coalesce("secrets", array()))
