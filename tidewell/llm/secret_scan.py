"""Secret scans over an incremental ledger of content-addressed texts.

Every version of every document is addressed by the digest of its content (its blob).
The ledger remembers which rule versions have seen which blobs and what they found, so a
scan reads only blobs that some rule has not seen yet, each once however many documents
hold it. Findings then join back to all documents with that content.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewell.llm.common import stage, texts
from tidewell.sources.tables import load_stage, save_stage, stage_exists


@dataclass(frozen=True)
class Rule:
    """A pattern for one kind of secret. Matches whose ``group`` is shorter than ``least`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}", 0, 24),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"[a-z]{3,10}://[^\s:/@]{1,100}:[^\s:/@]{3,100}@"),
)
STORED = "array<struct<start:int,end:int,rule:string>>"
FINDINGS = "array<struct<start:int,place:int,end:int,kind:string>>"


def spans(text: Column, rule: Rule) -> Column:
    """Leftmost, non-overlapping matches as (start, end, rule); code points, end exclusive.

    The pieces between matches and the matches themselves alternate, so their lengths
    add up to the positions.
    """
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(0)), lambda x: F.length(x)).alias("size"),
        F.transform(F.regexp_extract_all(text, pattern, F.lit(rule.group)), lambda x: F.length(x)).alias("value"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(STORED).alias("out"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + part["gap"]
        end = begin + F.coalesce(part["size"], F.lit(0))
        found = F.struct(begin.alias("start"), end.alias("end"), F.lit(rule.key).alias("rule"))
        out = F.when(part["value"] >= rule.least, F.array_append(state["out"], found)).otherwise(state["out"])
        return F.struct(end.alias("at"), out.alias("out"))

    return F.aggregate(parts, start, step)["out"]


def scan(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = BASE_RULES + MORE_RULES) -> DataFrame:
    """One row per document: (doc_id, blob, findings), findings by start, then rule order.

    ``ledger`` is a folder on shared storage that later scans may pass again; it gains one
    part for what this scan had to read. Findings of other versions of a rule stay in it, but
    are not reported. Null texts are empty and hold nothing. Repeated rows and rows without a doc_id
    get the findings of their text like any other. An empty table gives an empty result; texts are read whole.
    """
    spark = docs.sparkSession
    hashed = texts(docs).withColumn("blob", F.sha2("text", 256))
    paths = stage(spark, hashed.select("doc_id", "blob"), "paths")
    keys = [rule.key for rule in rules]
    blobs = paths.groupBy("blob").agg(F.min("doc_id").alias("holder"))
    if stage_exists(spark, ledger):
        seen = load_stage(spark, ledger).groupBy("blob").agg(F.flatten(F.collect_list("rules")).alias("seen"))
        blobs = blobs.join(seen, "blob", "left")
    else:
        blobs = blobs.withColumn("seen", F.lit(None).cast("array<string>"))
    missing = F.array_except(F.lit(keys), F.coalesce("seen", F.array().cast("array<string>")))
    unseen = blobs.select(F.col("blob").alias("wanted"), "holder", missing.alias("rules")).where(F.size("rules") > 0)
    # one document of each blob brings its text; the digest tells apart rows that share a doc_id
    read = hashed.join(unseen, F.col("doc_id").eqNullSafe(F.col("holder")) & (F.col("blob") == F.col("wanted")))
    found = [F.when(F.array_contains("rules", rule.key), spans(F.col("text"), rule)).otherwise(F.array().cast(STORED))
             for rule in rules]
    save_stage(read.select("blob", "rules", F.concat(*found).alias("findings")), ledger, "append")
    known = load_stage(spark, ledger).select(F.col("blob").alias("of"), "findings").where(F.size("findings") > 0)
    kinds = F.lit([rule.kind for rule in rules])

    def report(x: Column) -> Column:
        place = F.array_position(F.lit(keys), x["rule"]).cast("int") - 1
        return F.struct(x["start"].alias("start"), place.alias("place"), x["end"].alias("end"), F.get(kinds, place).alias("kind"))

    current = F.transform(F.filter("findings", lambda x: x["rule"].isin(keys)), report)
    wanted = F.array_sort(F.array_distinct(F.flatten(F.collect_list(current))))
    by_blob = stage(spark, known.groupBy("of").agg(wanted.alias("findings")), "findings")
    return paths.join(by_blob, F.col("blob") == F.col("of"), "left").select(
        "doc_id", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))
