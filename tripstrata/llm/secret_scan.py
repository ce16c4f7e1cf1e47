"""Incremental secret scanning of every file version, backed by a ledger of completed scans.

A text is identified by its SHA-256 (its blob), and a rule by a hash of its definition (its version).
The ledger is an append-only Parquet table of blobs, the rule versions applied to them and their findings.
A run scans only the (blob, rule) pairs missing from the ledger: new content is scanned once, however many
paths share it, and known content only with new or changed rules. The ledger stores offsets, not secrets.

Ledger rows are self-contained and duplicates are harmless, so the ledger stays valid after a partial
failure or concurrent runs.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripstrata.llm.batches import to_utf8_bytes, with_text_columns
from tripstrata.llm.frames import join_salted, shields_columns
from tripstrata.sources.files import Location
from tripstrata.sources.workspace import checkpoint_df

_FINDINGS_SCHEMA = "findings array<struct<rule: string, start: long, end: long>>"
_LEDGER_SCHEMA = f"blob binary, rules array<string>, {_FINDINGS_SCHEMA}"
_FILTER_SLOTS = 1 << 20


@dataclass(frozen=True)
class Rule:
    """Detect leftmost non-overlapping ``pattern`` matches whose ``group`` has at least ``min_length`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> str:
        return hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:16]

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return (
            match.span()
            for match in matches
            if len(match[self.group] or "") >= self.min_length
        )


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)
# Published formats for PEM private keys, JWTs, GitHub and Slack tokens, and credentials in URLs.
FORMAT_RULES = (
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]{0,20}KEY-----)?",
    ),
    Rule("web_token", r"eyJ(?<![\w-]eyJ)[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("url_login", r"://[^\s/:@]+:[^\s/@]{3,}@"),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read the ledger, or return an empty DataFrame if it does not exist yet."""
    if Location(spark, path).exists():
        return spark.read.schema(_LEDGER_SCHEMA).parquet(path)
    return spark.createDataFrame([], _LEDGER_SCHEMA).limit(0)


def _with_content_hash(df: DataFrame) -> DataFrame:
    return df.withColumn("blob", F.unhex(F.sha2(to_utf8_bytes(), 256)))


def _find_unscanned_blobs(
    hashed_df: DataFrame, ledger: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Return each ``blob`` that needs scanning, with the versions of the ``rules`` not yet applied to it."""
    applied_rules = ledger.groupBy("blob").agg(
        F.flatten(F.collect_set("rules")).alias("seen")
    )
    missing_rules = F.array_except(
        F.lit([rule.version for rule in rules]), F.coalesce("seen", F.array())
    )
    blobs = hashed_df.select("blob").distinct().join(applied_rules, "blob", "left")
    return blobs.select("blob", missing_rules.alias("rules")).filter("size(rules) > 0")


def _scan_pending_blobs(
    versions: DataFrame, pending: DataFrame, rules: Sequence[Rule]
) -> DataFrame:
    """Scan the pending (blob, rule) pairs and return their ledger rows."""
    rules_by_version = {rule.version: rule for rule in rules}

    def scan_batch(texts: pa.Array, pending_rules: pa.Array) -> dict[str, list]:
        decoded = (text.decode(errors="replace") for text in texts.to_pylist())
        return {
            "findings": [
                [
                    (version, *span)
                    for version in rule_versions
                    for span in rules_by_version[version].spans(text)
                ]
                for text, rule_versions in zip(decoded, pending_rules.to_pylist())
            ]
        }

    # A size-bounded hash filter keeps most already scanned texts out of the shuffle when few are pending.
    slot = F.pmod(F.hash("blob"), F.lit(_FILTER_SLOTS))
    slots = F.broadcast(pending.select(slot.alias("slot")).distinct())
    texts = (
        _with_content_hash(versions.select("text"))
        .join(slots, slot == F.col("slot"), "left_semi")
        .dropDuplicates(["blob"])
    )
    scanned = with_text_columns(
        texts.join(pending, "blob"), scan_batch, _FINDINGS_SCHEMA, F.col("rules")
    )
    return scanned.select("blob", "rules", "findings")


@shields_columns
def scan_versions(
    versions: DataFrame, ledger_path: str, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Scan the ``text`` column incrementally, update the ledger, and return each row with its findings.

    ``blob`` and ``findings`` replace ``text``; other columns, such as a path or commit, are preserved.
    Each finding has a ``kind``, a ``start`` and an exclusive ``end``, with offsets in code points. Findings
    are ordered by start, then by rule. Null text is treated as empty, duplicate rows each get the findings,
    and empty input gives an empty result. A text that changes during the run raises an error and is never
    reported as clean. A task's memory usage is proportional to its longest text.
    """
    if not rules:
        raise ValueError("There must be a rule.")
    spark, rules = versions.sparkSession, list(dict.fromkeys(rules))
    hashed_df = checkpoint_df(_with_content_hash(versions).drop("text", "findings"))
    pending = checkpoint_df(
        _find_unscanned_blobs(hashed_df, read_ledger(spark, ledger_path), rules)
    )
    if pending.count():
        _scan_pending_blobs(versions, pending, rules).write.mode("append").parquet(
            ledger_path
        )
        if not _find_unscanned_blobs(
            pending, read_ledger(spark, ledger_path), rules
        ).isEmpty():
            raise RuntimeError(
                "Some texts changed before they could be scanned. Run the scan again."
            )

    rule_versions = F.lit([rule.version for rule in rules])
    rule_kinds = F.lit([rule.kind for rule in rules])
    findings = read_ledger(spark, ledger_path).select("blob", F.inline("findings"))
    findings = findings.withColumn(
        "place", F.array_position(rule_versions, F.col("rule")).cast("int")
    ).filter("place > 0")

    def to_finding(span: Column) -> Column:
        kind = F.element_at(rule_kinds, span["place"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    sorted_findings = F.transform(
        F.sort_array(F.collect_set(F.struct("start", "place", "end"))), to_finding
    )
    joined = join_salted(
        hashed_df,
        findings.groupBy("blob").agg(sorted_findings.alias("findings")),
        "blob",
        "left",
    )
    return joined.withColumn("findings", F.coalesce("findings", F.array()))
