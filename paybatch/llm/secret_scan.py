"""Secret scanning with an incremental ledger of content-addressed blobs.

Every version of every document is addressed by the SHA-256 of its text.  The
ledger remembers which (blob, rule, rule version) pairs were scanned and what
was found.  A scan reads only pairs that the ledger lacks, one document per
distinct blob, and joins the findings back to every document that holds the
blob.  A changed rule gets a new version and is then scanned again.

Everything is DataFrame functions.  Spark's regular expressions return matched
text, not positions; the pieces between the matches (``split``) give those.

Defined results: a null text counts as empty; positions count code points, the
end is exclusive; each input row gets a row, repeated rows included.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paybatch.llm.columns import free_name, running, with_value

LEDGER_SCHEMA = ("blob string, rule string, version int, "
                 "spans array<struct<start:int,end:int>>")
#: Characters in the pieces that a text is cut into, so that a place in it is found fast.
CHUNK = 1024


@dataclass(frozen=True)
class Rule:
    """A secret's pattern (Java syntax) and the least length of one of its groups."""

    name: str
    pattern: str
    group: int
    min_length: int
    version: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                   r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    # greedy runs: a run that is too short holds no longer match, so the least
    # length can stand in the pattern and most text is never copied out
    Rule("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)


def match_spans(text: Column, found: Column, rule: Rule) -> Column:
    """Start and end of the matches ``found`` in ``text``, short ones dropped."""
    # each match with the text before it, back to the match before
    steps = F.transform(
        F.arrays_zip(F.slice(F.split(text, rule.pattern, -1), 1, F.size(found)).alias("gap"), found.alias("match")),
        lambda x: F.struct((F.length(x["gap"]) + F.length(x["match"])).alias("step"), F.length(x["match"]).alias("size"),
                           (F.length(F.regexp_extract(x["match"], rule.pattern, rule.group)) >= rule.min_length).alias("ok")))
    spans = with_value(steps, lambda own: F.zip_with(
        own, running(F.transform(own, lambda x: x["step"]), lambda a, b: a + b),
        lambda x, end: F.struct((end - x["size"]).alias("start"), end.alias("end"), x["ok"].alias("ok"))))
    return F.transform(F.filter(spans, lambda s: s["ok"]), lambda s: F.struct(s["start"], s["end"]))


def scan_blobs(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """New ledger rows for the blobs of ``docs``: blob, rule, version, spans.

    Pairs of blob and rule version that ``ledger`` holds are left out.
    """
    rows = _addressed(docs, id_col, text_col)
    # the blob is read from one document; grouping moves only ids and digests
    readers = rows.groupBy("blob").agg(F.min("id").alias("id"))
    if ledger is not None:
        known = ledger.groupBy("blob").agg(
            F.collect_set(F.concat_ws("@", "rule", "version")).alias("known"))
        readers = readers.join(known, "blob", "left")
        todo = [~F.coalesce(F.array_contains("known", f"{r.name}@{r.version}"), F.lit(False)) for r in rules]
        readers = readers.select("blob", "id", *[t.alias(f"todo_{r.name}") for t, r in zip(todo, rules)])
        readers = readers.filter(F.greatest(*[F.col(f"todo_{r.name}").cast("int") for r in rules], F.lit(0)) == 1)
    reader = readers.withColumnsRenamed({"blob": "_blob", "id": "_id"})
    texts = rows.join(reader, F.col("id").eqNullSafe(F.col("_id")) & (F.col("blob") == F.col("_blob")))
    for rule in rules:
        found = F.regexp_extract_all("content", F.lit(rule.pattern), F.lit(0))
        if ledger is not None:
            found = F.when(F.col(f"todo_{rule.name}"), found)
        texts = texts.withColumn(f"found_{rule.name}", found)
    nothing = F.array().cast("array<struct<start:int,end:int>>")
    entries = F.array(*[F.struct(
        F.lit(rule.name).alias("rule"), F.lit(rule.version).alias("version"),
        F.col(f"found_{rule.name}").isNotNull().alias("scanned"),
        F.when(F.size(f"found_{rule.name}") > 0,
               match_spans(F.col("content"), F.col(f"found_{rule.name}"), rule)).otherwise(
            nothing).alias("spans")) for rule in rules])
    return (texts.select("blob", F.explode(entries).alias("e")).filter("e.scanned")
            .select("blob", "e.rule", "e.version", "e.spans").dropDuplicates(["blob", "rule"]))


def find_secrets(docs: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id_col, blob, spans.

    ``spans`` is an array of (start, order, end, rule), by start and then by
    the rules' order.
    """
    fresh = scan_blobs(docs, ledger, rules, id_col, text_col)
    wanted = F.concat_ws("@", "rule", "version").isin([f"{r.name}@{r.version}" for r in rules])
    entries = fresh if ledger is None else fresh.unionByName(
        ledger.select("blob", "rule", "version", "spans")).filter(wanted)
    order = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.name, i)])
    findings = (entries.filter(F.size("spans") > 0)
                .select("blob", F.transform("spans", lambda s: F.struct(
                    s["start"].alias("start"), order[F.col("rule")].alias("order"), s["end"].alias("end"),
                    F.col("rule").alias("rule"))).alias("spans"))
                .groupBy("blob").agg(F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans")))
    paths = _addressed(docs, id_col, text_col).select(F.col("id").alias(id_col), "blob")
    return paths.join(findings, "blob", "left").select(
        id_col, "blob", F.coalesce("spans", F.array().cast(findings.schema["spans"].dataType)).alias("spans"))


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id",
           text_col: str = "text", mask: str = "[secret]") -> DataFrame:
    """``docs`` with every found secret replaced by ``mask``; overlapping ones by a single mask."""
    key, blob, spans = (free_name(docs, c) for c in ("_id", "_blob", "_spans"))
    found = find_secrets(docs, None, rules, id_col, text_col).filter(F.size("spans") > 0).select(
        F.col(id_col).alias(key), F.col("blob").alias(blob), F.col("spans").alias(spans)
    ).dropDuplicates([key, blob])
    text = F.coalesce(F.col(text_col), F.lit(""))
    clean = with_value(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0)), lambda chunks: with_value(
        running(F.transform(spans, lambda s: s["end"]), lambda a, b: F.greatest(a, b)), lambda ends: F.concat(
            # a span that begins before an earlier one ends adds no text and no mask
            F.array_join(F.transform(spans, lambda s, i: with_value(
                F.coalesce(F.get(ends, i - 1), F.lit(0)), lambda at: F.when(
                    s["start"] >= at, F.concat(_between(chunks, at, s["start"]), F.lit(mask))).otherwise(""))), ""),
            _between(chunks, F.element_at(ends, -1), F.length(text)))))
    joined = docs.join(found, F.col(id_col).eqNullSafe(F.col(key)) & (F.sha2(text, 256) == F.col(blob)), "left")
    return joined.withColumn(text_col, F.when(F.col(spans).isNotNull(), clean).otherwise(
        F.col(text_col))).select(*docs.columns)


def _addressed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("content"))
    return rows.withColumn("blob", F.sha2("content", 256))


def _between(chunks: Column, start: Column, end: Column) -> Column:
    """The text from ``start`` to ``end``, looking only at the chunks that hold it."""
    first = F.floor(start / CHUNK).cast("int")
    here = F.slice(chunks, first + 1, F.floor(end / CHUNK).cast("int") - first + 1)
    return F.substring(F.array_join(here, ""), start - first * CHUNK + 1, end - start)
