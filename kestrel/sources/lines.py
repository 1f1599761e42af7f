"""Parsers and validators for raw landing lines.

Each parser takes a raw line table (``line_id, dataset, file_name, line,
ingested_at``) and the catalogue, and adds a ``reason`` column (null for a
valid line, else the first check that fails) plus typed columns that are
filled only for valid lines.  Everything is one projection after a join with
the catalogue, which Spark broadcasts while it is small.

Copies of a line (equal ``line_id``) are full copies of the row, so dropping
them by ``line_id`` keeps exactly one.  That is the one shuffle of an ingest,
keyed by ``line_id`` and therefore free of dataset skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.text import is_blank, tab_fields, trim_space

# Reasons, in the order the checks are applied.
UNKNOWN_DATASET = "unknown_dataset"
EMPTY = "empty"
WRONG_WIDTH = "wrong_width"
NOT_A_NUMBER = "not_a_number"
BAD_LABEL = "bad_label"
BAD_TOKEN = "bad_token"
INDEX_OUT_OF_RANGE = "index_out_of_range"
UNSORTED = "unsorted"

# Whole-line patterns.  One match per line replaces a match per field, and
# possessive quantifiers keep the matcher linear.  White space around a field
# is anything but the tab that separates fields.
_WS = r"[ \r\n\f\x0B]"
_NUM = r"[+-]?[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+"
_FIELD = f"{_WS}*+{_NUM}{_WS}*+"
# Every field a number, except that the last may be blank (an empty weight).
LABELLED_LINE = f"^(?:{_FIELD}\t)++(?:{_FIELD}|{_WS}*+)$"
# Every field a number.
UNLABELLED_LINE = f"^{_FIELD}(?:\t{_FIELD})*+$"
# A trimmed LIBSVM line: a number, then ``index:value`` tokens after runs of spaces.
LIBSVM_LABEL = f"^{_NUM}(?: |$)"
LIBSVM_LINE = f"^{_NUM}(?: ++[+-]?[0-9]++:{_NUM})*+$"

_INF = float("inf")


def _finite(values: Column) -> Column:
    """No element of a numeric array is infinite (nulls are ignored)."""
    return F.coalesce((F.array_max(values) < _INF) & (F.array_min(values) > -_INF), F.lit(True))


def _line_values(line: Column) -> Column:
    """Fields of a tab-separated line as doubles; blank or bad fields become null."""
    return tab_fields(line).try_cast("array<double>")


def _with_width(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    cat = datasets.select("dataset", F.col("n_features").cast("int"))
    return lines.join(cat, "dataset", "left")


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``.

    Rows sharing an id are full copies, so a whole-row ``distinct`` keeps
    exactly one of each.  It runs as a hash aggregate with map-side
    combining, where de-duplicating on the id alone would need a sort-based
    aggregate to carry the string columns along.
    """
    return lines.distinct()


def labelled_reason(line: Column, n_features: Column) -> Column:
    """First failing check of a labelled TSV line, or null when valid.

    Valid: ``n_features + 2`` tab-separated fields (features, label, weight),
    each a finite decimal number after trimming, except that the last field
    (the weight) may be empty.
    """
    return (
        F.when(n_features.isNull(), F.lit(UNKNOWN_DATASET))
        .when(is_blank(line), F.lit(EMPTY))
        .when(F.size(tab_fields(line)) != n_features + 2, F.lit(WRONG_WIDTH))
        .when(~(line.rlike(LABELLED_LINE) & _finite(_line_values(line))), F.lit(NOT_A_NUMBER))
    )


def unlabelled_reason(line: Column, n_features: Column) -> Column:
    """First failing check of an unlabelled (scoring) TSV line, or null.

    Valid: exactly ``n_features`` fields, every one a finite decimal number
    after trimming; no field may be empty.
    """
    return (
        F.when(n_features.isNull(), F.lit(UNKNOWN_DATASET))
        .when(is_blank(line), F.lit(EMPTY))
        .when(F.size(tab_fields(line)) != n_features, F.lit(WRONG_WIDTH))
        .when(~(line.rlike(UNLABELLED_LINE) & _finite(_line_values(line))), F.lit(NOT_A_NUMBER))
    )


def parse_labelled(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Validate and type labelled TSV lines.

    ``datasets`` lists the datasets that take TSV files (``dataset,
    n_features``).  Adds ``n_features, reason, features, label, weight``;
    the typed columns are null on invalid lines.  ``weight`` is null when the
    last field is empty; a label of ``-0`` is 0.
    """
    df = _with_width(lines, datasets).select(
        *lines.columns, "n_features",
        labelled_reason(F.col("line"), F.col("n_features")).alias("reason"),
        _line_values(F.col("line")).alias("_values"),
    )
    n, valid, values = F.col("n_features"), F.col("reason").isNull(), F.col("_values")
    return df.select(
        *lines.columns, "n_features", "reason",
        F.when(valid, F.slice(values, 1, n)).alias("features"),
        F.when(valid, F.element_at(values, n + 1) + 0.0).alias("label"),
        F.when(valid, F.element_at(values, -1)).alias("weight"),
    )


def parse_unlabelled(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Validate and type unlabelled TSV lines; adds ``n_features, reason, features``."""
    df = _with_width(lines, datasets)
    reason = unlabelled_reason(F.col("line"), F.col("n_features"))
    return df.select(
        *lines.columns, "n_features", reason.alias("reason"),
        F.when(reason.isNull(), _line_values(F.col("line"))).alias("features"),
    )


def libsvm_is_comment(line: Column) -> Column:
    """An empty line, or one whose first non-blank character is ``#``."""
    t = trim_space(line)
    return (t == "") | t.startswith("#")


def _libsvm_indices(trimmed: Column) -> Column:
    return F.regexp_extract_all(trimmed, F.lit(" ([+-]?[0-9]+):"), 1).try_cast("array<double>")


def _libsvm_values(trimmed: Column) -> Column:
    return F.regexp_extract_all(trimmed, F.lit(":([^ ]*)"), 1).try_cast("array<double>")


def _libsvm_checks(t: Column, label: Column, index: Column, values: Column,
                   n_features: Column) -> Column:
    in_range = F.coalesce((F.array_min(index) >= 1) & (F.array_max(index) <= n_features), F.lit(True))
    ascending = F.array_sort(F.array_distinct(index)) == index
    return (
        F.when(n_features.isNull(), F.lit(UNKNOWN_DATASET))
        .when(~(t.rlike(LIBSVM_LABEL) & (F.abs(label) < _INF)), F.lit(BAD_LABEL))
        .when(~(t.rlike(LIBSVM_LINE) & _finite(values)), F.lit(BAD_TOKEN))
        .when(~in_range, F.lit(INDEX_OUT_OF_RANGE))
        .when(~ascending, F.lit(UNSORTED))
    )


def _libsvm_label(trimmed: Column) -> Column:
    return F.regexp_extract(trimmed, r"^(\S*)", 1).try_cast("double")


def libsvm_reason(line: Column, n_features: Column) -> Column:
    """First failing check of a non-comment LIBSVM line, or null when valid.

    The trimmed line splits on runs of spaces into a label and ``i:v``
    tokens; the label and each value are finite decimal numbers, each index
    is a decimal integer in ``1..n_features`` and indices strictly ascend.
    """
    t = trim_space(line)
    return _libsvm_checks(t, _libsvm_label(t), _libsvm_indices(t), _libsvm_values(t), n_features)


def parse_libsvm(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Validate and type LIBSVM lines.

    ``datasets`` lists the selection datasets (``dataset, n_features``).
    Adds ``n_features``, ``comment`` (bool), ``reason`` (null for valid rows
    and comments), and for valid rows ``label``, ``indices`` (0-based, in line
    order) and ``vals``.  The trimmed line and its extracted arrays are
    computed once, in their own projection, and shared by the checks and the
    typed columns.
    """
    trimmed = _with_width(lines, datasets).select(
        *lines.columns, "n_features", trim_space(F.col("line")).alias("_t"))
    t = F.col("_t")
    comment = (t == "") | t.startswith("#")
    parts = trimmed.select(
        *lines.columns, "n_features", "_t", comment.alias("comment"),
        F.when(~comment, _libsvm_label(t)).alias("_label"),
        F.when(~comment, _libsvm_indices(t)).alias("_index"),
        F.when(~comment, _libsvm_values(t)).alias("_values"),
    )
    checked = parts.select(
        *lines.columns, "n_features", "comment", "_label", "_index", "_values",
        F.when(~F.col("comment"), _libsvm_checks(
            F.col("_t"), F.col("_label"), F.col("_index"), F.col("_values"), F.col("n_features"),
        )).alias("reason"),
    )
    valid = ~F.col("comment") & F.col("reason").isNull()
    return checked.select(
        *lines.columns, "n_features", "comment", "reason",
        F.when(valid, F.col("_label") + 0.0).alias("label"),
        F.when(valid, F.transform("_index", lambda i: i.cast("int") - 1)).alias("indices"),
        F.when(valid, F.col("_values")).alias("vals"),
    )


def typed_rows(parsed: DataFrame, valid: Column, typed: list[str]) -> DataFrame:
    """The valid lines of a parsed table, of which the first typed column is never null.

    The typed columns leave through a generator, which filters do not cross.
    Spark would otherwise move the filter below the parser and parse each line
    once more, check by check, to evaluate it.
    """
    others = [c for c in parsed.columns if c not in typed]
    rows = parsed.select(*others, F.inline_outer(F.when(valid, F.array(F.struct(*typed)))))
    return rows.where(F.col(typed[0]).isNotNull())


def labelled_rows(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid typed training rows, one per ``line_id``."""
    parsed = parse_labelled(distinct_lines(lines), datasets)
    return typed_rows(parsed, F.col("reason").isNull(), ["features", "label", "weight"]).select(
        "line_id", "dataset", "file_name", "features", "label", "weight", "ingested_at"
    )


def unlabelled_rows(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid typed scoring rows, one per ``line_id``."""
    parsed = parse_unlabelled(distinct_lines(lines), datasets)
    return typed_rows(parsed, F.col("reason").isNull(), ["features"]).select(
        "line_id", "dataset", "file_name", "features", "ingested_at"
    )


def libsvm_rows(lines: DataFrame, datasets: DataFrame) -> DataFrame:
    """Valid sparse rows ``line_id, dataset, label, indices, vals, n_features``."""
    parsed = parse_libsvm(distinct_lines(lines), datasets)
    return typed_rows(parsed, ~F.col("comment") & F.col("reason").isNull(), ["label", "indices", "vals"]).select(
        "line_id", "dataset", "label", "indices", "vals", "n_features"
    )
