"""Discovery of order spreadsheets in a file listing, and checks for their required tabs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.config import DEFAULT_CONVENTIONS, Conventions
from orderloom.functions.sharing import with_struct_fields
from orderloom.functions.text import lookup, month_label, strip
from orderloom.operators.running import running_row_number, with_running
from orderloom.schemas import FILE_KEY, UNIT_KEY


@dataclass(frozen=True)
class Scope:
    """Optional filters for a run. Month bounds are inclusive and compared as strings."""

    source: str | None = None
    from_yyyymm: str | None = None
    to_yyyymm: str | None = None

    def apply(self, targets: DataFrame) -> DataFrame:
        if self.source is not None:
            targets = targets.where(F.col("source") == self.source)
        if self.from_yyyymm is not None:
            targets = targets.where(F.col("source_yyyymm") >= self.from_yyyymm)
        if self.to_yyyymm is not None:
            targets = targets.where(F.col("source_yyyymm") <= self.to_yyyymm)
        return targets


def rejection_reason(conventions: Conventions = DEFAULT_CONVENTIONS) -> Column:
    """Return why a listed file is rejected (``trashed``, ``name`` or ``mime_type``), or null if it is a target."""
    return (
        F.when(F.col("trashed"), "trashed")
        .when(F.isnull(month_label("file_name", conventions.name_pattern)), "name")
        .when(F.col("mime_type") != conventions.mime_type, "mime_type")
    )


def named_targets(
    files: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return the lineage columns of the files that match the naming convention."""
    return files.select(
        "source",
        F.expr("file_id AS source_file_id"),
        F.expr("file_name AS source_file_name"),
        month_label("file_name", conventions.name_pattern).alias("source_yyyymm"),
        F.expr("modified_time AS drive_modified_time"),
    ).where("source_yyyymm IS NOT NULL")


def select_targets(
    listing: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per order spreadsheet in a folder listing, removing duplicates caused by pagination.

    Nothing is trimmed or case-folded, so working copies and uploads of other types are excluded.
    """
    spreadsheets = listing.where(
        ~F.col("trashed") & (F.col("mime_type") == conventions.mime_type)
    )
    return named_targets(spreadsheets, conventions).distinct()


def with_load_rank(targets: DataFrame) -> DataFrame:
    """Add ``load_rank``, which numbers each source's files in the order their rows are applied."""
    return with_running(
        targets,
        ["source"],
        ["source_yyyymm", "source_file_id"],
        load_rank=running_row_number(),
    )


def expected_units(
    targets: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Return one row per file and required ``sheet_kind``."""
    return targets.withColumn("sheet_kind", F.explode(F.lit(list(conventions.titles))))


def kind_of_title(
    title: Column, conventions: Conventions = DEFAULT_CONVENTIONS
) -> Column:
    """Look up the sheet kind for a tab title, returning null if there is no exact match."""
    return lookup(title, {text: kind for kind, text in conventions.titles.items()})


def required_tabs(
    targets: DataFrame, tabs: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Left join the expected units to their tabs and add a ``found`` flag."""
    existing_tabs = tabs.withColumn(
        "sheet_kind", kind_of_title(F.col("title"), conventions)
    )
    units = expected_units(targets, conventions).join(existing_tabs, UNIT_KEY, "left")
    return units.withColumn("found", F.isnotnull("title"))


def with_near_match_titles(
    units: DataFrame, tabs: DataFrame, conventions: Conventions = DEFAULT_CONVENTIONS
) -> DataFrame:
    """Add ``near_title`` for missing units: a tab title that matches after NFKC normalization and trimming."""
    # Spark has no built-in Unicode normalization. Only the few unmatched titles go through this UDF.
    nfkc = F.pandas_udf(lambda titles: titles.str.normalize("NFKC"), "string")
    inferred_kind = kind_of_title(strip(nfkc("title")), conventions)
    near_matches = (
        tabs.where(~F.col("title").isin(list(conventions.titles.values())))
        .transform(with_struct_fields, F.struct(inferred_kind.alias("sheet_kind")))
        .groupBy(UNIT_KEY)
        .agg(F.min("title").alias("near_title"))
    )
    return units.join(near_matches, UNIT_KEY, "left").withColumn(
        "near_title", F.expr("if(found, NULL, near_title)")
    )


def kinds_by_file(units: DataFrame) -> DataFrame:
    """Aggregate the output of ``required_tabs`` to one row per file, listing its found and missing sheet kinds."""
    return units.groupBy(FILE_KEY).agg(
        F.expr(
            "sort_array(collect_list(sheet_kind) FILTER (WHERE found)) AS found_kinds"
        ),
        F.expr(
            "sort_array(collect_list(sheet_kind) FILTER (WHERE NOT found)) AS missing_kinds"
        ),
    )
