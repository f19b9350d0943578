"""Import: header conformance, union of uploads, null profiles and field checks.

Header matching works on column names only, so it runs while the plan is
built; the profiles and checks are single aggregation passes per upload.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.fields import BOOKKEEPING, HEADER_ALIASES, OPTIONAL_FIELDS, REQUIRED_FIELDS, standard_fields
from riskframe.functions.text import is_missing, ratio

log = logging.getLogger(__name__)

HIGH_NULL_BATCH_PCT = 30.0
HIGH_NULL_STANDALONE_PCT = 50.0
MILD_NULL_PCT = 20.0


@dataclass(frozen=True)
class Rename:
    original: str
    standard: str
    match_pass: int


def _matches(header: str, candidate: str, match_pass: int) -> bool:
    if match_pass == 1:
        return header == candidate
    if match_pass == 2:
        return header.strip().lower() == candidate.strip().lower()
    return header.replace(" ", "") == candidate.replace(" ", "")


def _merge_aliases(kind: str, extra: dict[str, str] | None) -> dict[str, tuple[str, ...]]:
    """Built-in aliases with user pairs in front; a pair may name the standard field on either side."""
    merged = {k: tuple(v) for k, v in HEADER_ALIASES[kind].items()}
    fields = set(standard_fields(kind))
    for a, b in (extra or {}).items():
        if b in fields:
            std, alias = b, a
        elif a in fields:
            std, alias = a, b
        else:
            std, alias = b, a
        merged[std] = (alias,) + tuple(x for x in merged.get(std, ()) if x != alias)
    return merged


def header_renames(columns: list[str], kind: str, extra_aliases: dict[str, str] | None = None) -> list[Rename]:
    """Renames that bring one upload's headers to the standard field names.

    Each standard field is matched in three passes (exact; trimmed and
    case-insensitive; spaces removed, case kept); candidates are its own name, then its
    aliases, and the first hit wins. A field already present as a header is
    not looked for, and bookkeeping columns are never renamed.
    """
    aliases = _merge_aliases(kind, extra_aliases)
    present = set(columns)
    taken: set[str] = set(BOOKKEEPING)
    renames: list[Rename] = []
    for std, alts in aliases.items():
        if std in present:
            taken.add(std)
    for std, alts in aliases.items():
        if std in present:
            continue
        found = None
        for match_pass in (1, 2, 3):
            for cand in (std,) + tuple(alts):
                for h in columns:
                    if h not in taken and _matches(h, cand, match_pass):
                        found = Rename(h, std, match_pass)
                        break
                if found:
                    break
            if found:
                break
        if found:
            taken.add(found.original)
            renames.append(found)
    return renames


def conform_columns(df: DataFrame, kind: str, extra_aliases: dict[str, str] | None = None) -> DataFrame:
    """Rename an upload's headers to standard names in one projection; unknown headers pass through."""
    mapping = {r.original: r.standard for r in header_renames(df.columns, kind, extra_aliases)}
    return df.select([F.col(f"`{c}`").alias(mapping.get(c, c)) for c in df.columns])


def rename_report(spark: SparkSession, uploads: dict[str, tuple[DataFrame, str]],
                  extra_aliases: dict[str, str] | None = None) -> DataFrame:
    """One row per applied rename: table_name, original, standard, match_pass."""
    rows = []
    for name, (df, kind) in uploads.items():
        rows += [(name, r.original, r.standard, r.match_pass) for r in header_renames(df.columns, kind, extra_aliases)]
    return spark.createDataFrame(rows, "table_name string, original string, standard string, match_pass int")


@dataclass
class UnionResult:
    data: DataFrame
    failed: bool
    missing: dict[str, list[str]] = field(default_factory=dict)

    def problems(self) -> list[str]:
        return [f"{name} lacks required field(s) {', '.join(m)}" for name, m in self.missing.items()]


def union_sources(uploads: dict[str, DataFrame], kind: str, force: bool = False,
                  source_column: str = "source_table") -> UnionResult:
    """Bag union by column name of conformed uploads, in the order given.

    Absent columns become NULL. An upload lacking a required field is left
    out and the step is marked failed, unless ``force`` keeps it.
    """
    required = REQUIRED_FIELDS[kind]
    kept: list[DataFrame] = []
    missing: dict[str, list[str]] = {}
    for name, df in uploads.items():
        lack = [f for f in required if f not in df.columns]
        if lack:
            missing[name] = lack
            if not force:
                continue
        kept.append(df.select(F.lit(name).alias(source_column), *[F.col(f"`{c}`") for c in df.columns]))
    result = None
    for df in kept:
        result = df if result is None else result.unionByName(df, allowMissingColumns=True)
    if result is None:
        first = next(iter(uploads.values()))
        result = first.select(F.lit(None).cast("string").alias(source_column), *first.columns).limit(0)
    failed = bool(missing) and not force
    out = UnionResult(result, failed, missing)
    if missing:
        log.warning("import of %s: %s%s", kind, "; ".join(out.problems()), "" if force else " (left out, step failed)")
    return out


def profiled_columns(df: DataFrame) -> list[str]:
    return [c for c in df.columns if c not in BOOKKEEPING]


def file_null_counts(df: DataFrame, file_column: str = "src_file") -> DataFrame:
    """One wide row per file: its rows and missing cells per column, in one aggregation pass."""
    cols = profiled_columns(df)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(is_missing(F.col(f"`{c}`"))).alias(f"m{i}") for i, c in enumerate(cols)]
    return df.groupBy(file_column).agg(*aggs)


def null_profile(df: DataFrame, file_column: str = "src_file") -> DataFrame:
    """Per file and column: rows, missing cells and missing percentage (2 places, half even)."""
    cols = profiled_columns(df)
    wide = file_null_counts(df, file_column)
    if not cols:
        return wide.select(F.col(file_column).alias("src_file"), F.lit(None).cast("string").alias("column_name"),
                           "rows", F.lit(0).cast("bigint").alias("missing"),
                           F.lit(0.0).alias("missing_pct")).limit(0)
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"m{i}").alias("missing"))
                                for i, c in enumerate(cols)]))
    long = wide.select(F.col(file_column).alias("src_file"), "rows", pairs.alias("p"))
    return long.select("src_file", "p.column_name", "rows", "p.missing",
                       _pct(F.col("p.missing"), F.col("rows")).alias("missing_pct"))


def _pct(num: Column, den: Column) -> Column:
    return ratio(num * 100, den, 2)


def field_check(df: DataFrame, kind: str, high_null_pct: float = HIGH_NULL_BATCH_PCT,
                mild_null_pct: float = MILD_NULL_PCT, file_column: str = "src_file") -> DataFrame:
    """Findings per file of one conformed upload.

    ``missing_required`` / ``missing_optional`` for absent fields, ``extra``
    for unknown columns, ``high_null`` at or above the threshold and
    ``mild_null`` from 20% up to it. The upload is judged by its own headers.
    """
    cols = profiled_columns(df)
    known = set(standard_fields(kind))
    static = [("missing_required", f) for f in REQUIRED_FIELDS[kind] if f not in df.columns]
    static += [("missing_optional", f) for f in OPTIONAL_FIELDS[kind] if f not in df.columns]
    static += [("extra", c) for c in cols if c not in known]
    wide = file_null_counts(df, file_column)
    items = [F.struct(F.lit(k).alias("finding"), F.lit(f).alias("field"), F.lit(None).cast("double").alias("missing_pct"))
             for k, f in static]
    for i, c in enumerate(cols):
        pct = _pct(F.col(f"m{i}"), F.col("rows"))
        finding = F.when(pct >= high_null_pct, "high_null").when(pct >= mild_null_pct, "mild_null")
        items.append(F.struct(finding.alias("finding"), F.lit(c).alias("field"), pct.alias("missing_pct")))
    out = wide.select(F.col(file_column).alias("src_file"), F.explode(F.array(*items)).alias("f"))
    return out.select("src_file", "f.finding", "f.field", "f.missing_pct").where(F.col("finding").isNotNull())
