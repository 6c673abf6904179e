"""Secret scanning with a ledger of what was scanned before.

A version of a document is addressed by the SHA-256 of its content (a blob). Only pairs of a blob and
a rule version that the ledger lacks are scanned, each blob once however many paths hold it; findings
are then joined back to all paths. Everything runs on built-in SQL functions.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keytally.llm.common import boxed
from keytally.session import run_folder
from keytally.sources import fs


class Rule(NamedTuple):
    """A pattern whose ``group`` must have at least ``least`` characters; raise ``version`` on a change."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


# In the order in which findings with the same start are listed. A minimum length stands in the
# pattern where the longest run of characters is the whole match, so that short runs are passed over.
RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
         group=2, least=12),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)

_SPANS = "array<struct<start:int,end:int>>"
_FINDINGS = "array<struct<start:int,rank:int,kind:string,end:int>>"
LEDGER = f"blob string, rules array<string>, findings {_FINDINGS}"


def spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as (start, end) in code points, ``end`` exclusive.

    Matches and the gaps between them alternate, so their lengths add up to positions.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    values = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.zip_with(F.split(text, rule.pattern, -1), F.arrays_zip(matches.alias("m"), values.alias("v")),
                       lambda gap, hit: F.struct(F.length(gap).alias("gap"), F.length(hit["m"]).alias("match"),
                                                 F.length(hit["v"]).alias("value")))

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + s["gap"]
        end = start + F.coalesce(s["match"], F.lit(0))
        hit = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(end.alias("at"), F.when(s["value"] >= rule.least, F.concat(done["found"], hit.cast(_SPANS)))
                        .otherwise(done["found"]).alias("found"))

    found = F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("found")), step,
                        lambda done: done["found"])
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(_SPANS))


def blob_of(text: Column) -> Column:
    """Content address; a null text has the address of the empty one."""
    return F.sha2(F.coalesce(text.cast("string"), F.lit("")), 256)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, text_col: str = "text",
                rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows (blob, rules, findings) for the pairs of blob and rule version not in ``ledger``.

    Append them to the ledger. A blob without findings gets a row too, so it isn't scanned again.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    blobs = versions.select(text.alias("text"), blob_of(F.col(text_col)).alias("blob")).dropDuplicates(["blob"])
    if ledger is None:
        blobs = blobs.withColumn("seen", F.array().cast("array<string>"))
    else:
        seen = ledger.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        blobs = (blobs.join(seen, "blob", "left")
                 .withColumn("seen", F.coalesce("seen", F.array().cast("array<string>"))))
    keys = F.array(*(F.lit(r.key) for r in rules))
    blobs = blobs.withColumn("rules", F.array_except(keys, "seen")).where(F.size("rules") > 0)

    def found_by(rank: int, rule: Rule) -> Column:
        labelled = F.transform(spans(F.col("text"), rule), lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), s["end"].alias("end")))
        return F.when(F.array_contains("rules", rule.key), labelled).otherwise(F.array().cast(_FINDINGS))

    found = [found_by(rank, rule) for rank, rule in enumerate(rules)]
    return blobs.select("blob", "rules", F.concat(*found).alias("findings"))


def findings_by_path(versions: DataFrame, ledger: DataFrame, text_col: str = "text",
                     keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``keep`` columns of every version with its ``findings``, sorted by start and then by rule.

    Equal texts share their findings; null and empty texts have none; repeated rows stay.
    """
    found = (ledger.where(F.size("findings") > 0).groupBy("blob")
             .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("findings")))).alias("findings")))
    paths = versions.select(*keep, blob_of(F.col(text_col)).alias("blob"))
    return (paths.join(found, "blob", "left").drop("blob")
            .withColumn("findings", F.coalesce("findings", F.array().cast(_FINDINGS))))


def redact(text: Column, findings: Column, mark: str = "[SECRET]") -> Column:
    """The text with every found span replaced by ``mark``; overlapping spans become one."""
    def step(done: Column, f: Column) -> Column:
        gap = f["start"] - done["at"]
        more = F.when(gap >= 0, F.concat(done["out"], F.substring(text, done["at"] + 1, gap), F.lit(mark)))
        return F.struct(F.greatest(done["at"], f["end"]).alias("at"), more.otherwise(done["out"]).alias("out"))

    return F.aggregate(findings, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), step,
                       lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.length(text))))


def redacted(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the secrets of every text replaced; all rows and other columns stay."""
    found = findings_by_path(boxed(docs), scan_unseen(docs, text_col=text_col), f"row.{text_col}", keep=("row",))
    text = F.col("row")[text_col]
    clean = F.when(F.size("findings") > 0, redact(text, F.col("findings"))).otherwise(text)
    return found.select(*((clean if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns))


def _listed(findings: Column) -> Column:
    return F.array_join(F.transform(findings, lambda f: F.concat_ws(":", f["kind"], f["start"], f["end"])), ",")


def scan_into(ledger: str, versions: DataFrame, text_col: str = "text") -> DataFrame:
    """Scan what the ledger stored in the folder ``ledger`` lacks, append it there, and return the whole ledger.

    A folder that does not exist yet is an empty ledger. A pair that two runs scan at the same time is listed
    twice, which changes no result.
    """
    spark = versions.sparkSession
    known = spark.read.schema(LEDGER).parquet(ledger) if fs.exists(spark, ledger) else None
    scan_unseen(versions, known, text_col).write.mode("append").parquet(ledger)
    return spark.read.schema(LEDGER).parquet(ledger)


def secret_report(spark: SparkSession, root: str, ledger: str | None = None) -> DataFrame:
    """Per document of ``documents``: findings of each basic kind, a digest of them, and all spans.

    Given the ``ledger`` folder of earlier runs, only contents and rule versions that are new to it are scanned.
    """
    docs = spark.read.parquet(f"{root}/documents.parquet")
    found = findings_by_path(docs, scan_into(ledger or f"{run_folder(spark, 'secrets')}/ledger", docs))

    def of(*kinds: str) -> Column:
        return F.filter("findings", lambda f: f["kind"].isin(*kinds))

    basic = of("assign", "access", "hex")
    return found.select("doc_id", *(F.size(of(k)).cast("long").alias(f"n_{k}") for k in ("assign", "access", "hex")),
                        F.sha2(_listed(basic), 256).alias("base_sha256"), _listed(F.col("findings")).alias("spans"))
