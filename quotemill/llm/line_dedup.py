"""Exact and fuzzy line-level deduplication across a corpus, in pure Spark SQL.

Fuzzy matching uses a partition-based similarity join (Li, Deng, Wang and Feng, "Pass-Join", 2011). Each line is indexed
by ``max_edits + 1`` segments, so any similar line contains one of them unchanged at a nearby offset. Each line probes
the index with the few substrings that could match, and a banded bit-parallel edit distance verifies the candidates.

Exact duplicates are excluded before the search, and text is only re-read for lines that share a segment. A semi-join
stops at each line's first match, so candidate pairs are never materialized.

Heavily skewed buckets are repeatedly repartitioned on the text that remains after removing what all their lines have in
common, as long as that reduces the estimated cost. Buckets that remain large are split into tiles.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, struct

from quotemill.functions.sql import literal, aliased_columns, with_columns
from quotemill.llm.edit_distance import (
    char_histogram,
    common_affix_length,
    edit_distance,
    passes_histogram_filter,
)
from quotemill.llm.frames import (
    bloom_filter_join,
    wrap_with_row_id,
    lookup_join,
    salted_lookup_join,
    unwrap_doc,
)
from quotemill.session import Materializer, materialize, working_tables

# Lines whose lengths differ by less than this many characters per segment mostly share a segment width, and so can
# share their probes.
WIDTH_STEP = 4

# Approximate maximum number of lines from one bucket that a task compares pairwise.
TILE_LINES = 512

# Repartitioning replicates each line about this many times, so it is not worthwhile for buckets with fewer tiles.
MIN_TILES_TO_REFINE = 8

WHITESPACE_CHARS = literal(" \t\v\f\r")
SPLIT_LINES_EXPR = "split(doc.text, '\\n')"
LINE_KEY = ["row", "line_no"]
ENTRY_COLUMNS = (*LINE_KEY, "line", "length", "tally")


def _explode_lines(df: DataFrame) -> DataFrame:
    return df.selectExpr("row", f"posexplode({SPLIT_LINES_EXPR}) AS (line_no, line)")


def _segment_width(length: str, max_edits: int) -> str:
    base_width = f"int(({length}) DIV {max_edits + 1})"
    return f"IF({base_width} < {4 * WIDTH_STEP}, {base_width}, {base_width} - {base_width} % {WIDTH_STEP})"


def _segments(
    text: str,
    width: str,
    max_edits: int,
    shifted: bool,
    build_probe: Callable[[str, str, str], str],
) -> str:
    """Build a SQL array of probes for the segments of ``text``, or for their ``shifted`` variants.

    Requires a ``length`` column. At least one unchanged segment has no more edits than segments on either side of it.
    Leading segments are therefore anchored to the start of the text and trailing ones to its end, and the outermost
    segments never shift.
    """
    probes = []
    for segment in range(max_edits + 1):
        edge_distance = min(segment, max_edits - segment)
        anchor = (
            f"1 + {edge_distance} * {width}"
            if segment == edge_distance
            else f"1 + length - {edge_distance + 1} * {width}"
        )
        for start in (
            f"{anchor} + {shift}"
            for shift in range(-edge_distance, edge_distance + 1)
            if bool(shift) == shifted
        ):
            probes.append(
                build_probe(
                    f"xxhash64({segment}, {width}, substr({text}, {start}, {width}))",
                    start,
                    width,
                )
            )
    return f"array({', '.join(probes)})"


def _with_probes(
    df: DataFrame,
    text: str,
    max_edits: int,
    build_probe: Callable[[str, str, str], str],
) -> DataFrame:
    """Add a ``probes`` array column, calling ``build_probe`` with each probe's bucket, start and width.

    The first ``max_edits + 1`` probes are the text's index keys. The array also covers the segment widths of all
    lengths within ``max_edits`` of the text's own, which adds at most two widths.
    """
    width_inputs = {
        "width": "length",
        "narrower": f"greatest(length - {max_edits}, 0)",
        "wider": f"length + {max_edits}",
    }
    with_length = with_columns(df, length=f"length({text})")
    with_widths = with_columns(
        with_length,
        **{
            name: _segment_width(length, max_edits)
            for name, length in width_inputs.items()
        },
    )
    base_probes, narrower_probes, wider_probes = (
        f"concat({', '.join(_segments(text, width, max_edits, shifted, build_probe) for shifted in (False, True))})"
        for width in width_inputs
    )
    extra_probes = f"IF(narrower < width, {narrower_probes}, array()), IF(wider > width, {wider_probes}, array())"
    return with_columns(
        with_widths, probes=f"array_distinct(concat({base_probes}, {extra_probes}))"
    )


def _fingerprint_lines(df: DataFrame, max_edits: int, min_length: int) -> DataFrame:
    """Compute a 128-bit digest and the probe buckets for each non-blank line."""
    non_blank = _explode_lines(df).filter(
        f"trim(LEADING {WHITESPACE_CHARS} FROM line) <> ''"
    )
    line_probes = _with_probes(
        non_blank, "line", max_edits, lambda bucket, start, width: bucket
    )
    digest = aliased_columns(high="xxhash64(line)", low="xxhash64(length, line)")
    return line_probes.select(
        *LINE_KEY,
        *digest,
        *aliased_columns(buckets=f"IF(length >= {min_length}, probes, NULL)"),
    )


def _build_candidate_entries(
    df: DataFrame, distinct_lines: DataFrame, max_edits: int, store: Materializer
) -> DataFrame:
    """Return one row per line and candidate bucket, with the line's text and the bucket size (``crowd``)."""
    entries = distinct_lines.selectExpr(
        *LINE_KEY, "posexplode(buckets) AS (nth, bucket)"
    )
    entries = with_columns(entries, is_indexed=f"nth <= {max_edits}")
    bucket_sizes = entries.groupBy("bucket").agg(
        *aliased_columns(crowd="count(*)", has_index="any(is_indexed)")
    )
    bucket_sizes = store(
        bucket_sizes.filter("crowd > 1 AND has_index").drop("has_index")
    )
    candidates = salted_lookup_join(entries, bucket_sizes, ["bucket"], "crowd")
    entries_by_line = store(
        candidates.groupBy(*LINE_KEY).agg(
            *aliased_columns(entries="collect_list(struct(bucket, is_indexed, crowd))")
        )
    )
    candidate_lines = bloom_filter_join(_explode_lines(df), entries_by_line, LINE_KEY)
    with_histograms = store(
        with_columns(
            candidate_lines, length="length(line)", tally=char_histogram("line")
        )
    )
    return with_histograms.selectExpr(*ENTRY_COLUMNS, "inline(entries)")


def _build_sub_entries(parents: DataFrame, max_edits: int) -> DataFrame:
    """Return one entry per probe of each parent's ``core``, with ``rest`` holding the core minus that substring."""

    def build_probe_struct(bucket: str, start: str, width: str) -> str:
        return f"struct({bucket} AS bucket, left(core, {start} - 1) || substr(core, {start} + {width}) AS rest)"

    # Probes are never empty. An inner generator would make Catalyst add that check, copying the expression twice more.
    explode_expr = "posexplode_outer(probes) AS (nth, probe)"
    probes = _with_probes(parents, "core", max_edits, build_probe_struct).selectExpr(
        "*", explode_expr
    )
    parent_cols = (
        *LINE_KEY,
        "line",
        "length(line) AS length",
        "tally",
        "bucket AS parent",
        "crowd",
    )
    return probes.selectExpr(
        *parent_cols, "probe.*", f"is_indexed AND nth <= {max_edits} AS is_indexed"
    )


def _strip_common_affixes(entries: DataFrame, store: Materializer) -> DataFrame:
    """Add a ``core`` column: ``rest`` without the prefix and suffix common to its whole bucket."""
    prefix_aggs = aliased_columns(first="min(rest)", last="max(rest)")
    suffix_aggs = aliased_columns(
        first_by_end="reverse(min(reverse(rest)))",
        last_by_end="reverse(max(reverse(rest)))",
    )
    bucket_stats = entries.groupBy("bucket").agg(
        *prefix_aggs,
        *suffix_aggs,
        *aliased_columns(shortest="min(length(rest))", rests="count(*)"),
    )
    prefix_lengths = with_columns(
        bucket_stats, head=common_affix_length("left", "first", "last", "shortest")
    )
    suffix_length_expr = common_affix_length(
        "right", "first_by_end", "last_by_end", "shortest - head"
    )
    affix_lengths = store(
        prefix_lengths.selectExpr(
            "bucket", "rests", "head", f"{suffix_length_expr} AS tail"
        )
    )
    joined = salted_lookup_join(entries, affix_lengths, ["bucket"], "rests")
    return with_columns(
        joined, core="substr(rest, head + 1, length(rest) - head - tail)"
    )


def _split_skewed_buckets(
    entries: DataFrame, max_edits: int, tile_lines: int, store: Materializer
) -> DataFrame:
    """Split skewed buckets into sub-buckets based on each line's ``core``, unless that would cost significantly more.

    No matches are lost, since removing the same aligned text from two lines cannot increase their edit distance.
    """
    is_skewed = f"crowd > {MIN_TILES_TO_REFINE * tile_lines}"
    cost_expr = f"crowd * (1 + crowd / {tile_lines})"
    if entries.filter(is_skewed).isEmpty():
        return entries
    result = entries.filter(f"NOT {is_skewed}")
    full_lines = with_columns(entries.filter(is_skewed), core="line")
    skewed = _build_sub_entries(full_lines, max_edits).filter("bucket = parent")
    while not skewed.isEmpty():
        children = _build_sub_entries(
            _strip_common_affixes(skewed, store), max_edits
        ).drop("crowd")
        children = with_columns(children, bucket="xxhash64(parent, bucket)")
        bucket_sizes = children.groupBy("parent", "bucket").agg(
            *aliased_columns(crowd="count(*)", has_index="any(is_indexed)")
        )
        bucket_sizes = store(
            bucket_sizes.filter("crowd > 1 AND has_index").drop("has_index")
        )
        split_costs = bucket_sizes.groupBy(*aliased_columns(bucket="parent")).agg(
            *aliased_columns(after=f"sum({cost_expr})")
        )
        rejected_splits = store(
            skewed.select("bucket", "crowd")
            .distinct()
            .join(split_costs, "bucket")
            .filter(f"after > 1.5 * {cost_expr}")
        )
        rejected_parents = rejected_splits.selectExpr("bucket AS parent", "crowd")
        accepted_splits = store(
            salted_lookup_join(
                bucket_sizes,
                rejected_parents,
                ["parent"],
                "crowd",
                "left_anti",
                spread_by="bucket",
            )
        )
        children = store(
            salted_lookup_join(children, accepted_splits, ["parent", "bucket"], "crowd")
        )
        unsplit = salted_lookup_join(
            skewed, rejected_splits, ["bucket"], "crowd", "left_semi"
        )
        for leaf_entries in (unsplit, children.filter(f"NOT {is_skewed}")):
            result = result.union(leaf_entries.select(*entries.columns))
        skewed = children.filter(is_skewed)
    return result


def _with_earlier_prefix(entries: DataFrame) -> DataFrame:
    return entries.toDF(*(f"earlier_{column}" for column in entries.columns))


def _matches_earlier_line(max_edits: int) -> str:
    """Build the join condition for a line being within ``max_edits`` of an earlier one. Cheap checks come first."""
    prefilter = passes_histogram_filter(
        "tally", "earlier_tally", "abs(length - earlier_length)", max_edits
    )
    is_later = "(earlier_row < row OR earlier_row = row AND earlier_line_no < line_no)"
    return f"{prefilter} AND {is_later} AND {edit_distance('line', 'earlier_line', max_edits)} <= {max_edits}"


def _near_repeats(
    entries: DataFrame, max_edits: int, tile_lines: int, store: Materializer
) -> DataFrame:
    """Return the keys of lines that are within ``max_edits`` of an earlier line.

    Lines in a large bucket are first compared with its earliest indexed line, which resolves a cluster of variants in
    linear time. Unmatched lines are then compared with every indexed line in their buckets, on a stripe-by-tile grid.
    """
    large_bucket_entries = entries.filter(f"crowd > {tile_lines}")
    earliest = (
        large_bucket_entries.filter("is_indexed")
        .groupBy("bucket", "crowd")
        .agg(F.min(struct(*ENTRY_COLUMNS)).alias("entry"))
    )
    earliest = _with_earlier_prefix(earliest.select("bucket", "crowd", "entry.*"))
    representatives = store(earliest.withColumnRenamed("earlier_bucket", "bucket"))
    with_representative = salted_lookup_join(
        large_bucket_entries, representatives, ["bucket"], "earlier_crowd"
    )
    first_pass_matches = store(
        with_representative.filter(_matches_earlier_line(max_edits)).select(*LINE_KEY)
    )

    probes = lookup_join(entries, first_pass_matches, LINE_KEY, "left_anti")
    index = entries.filter("is_indexed")
    unmatched_counts = probes.filter(f"crowd > {tile_lines}").groupBy("bucket").count()
    bucket_stats = representatives.select("bucket", "earlier_crowd").join(
        unmatched_counts, "bucket", "left"
    )
    grid_sizes = store(
        bucket_stats.selectExpr(
            "bucket", "earlier_crowd", f"ceil(count / {tile_lines}) AS stripes"
        )
    )
    n_tiles = f"ceil(crowd / {tile_lines})"
    n_stripes = "coalesce(stripes, 1)"

    def assign_grid_cells(
        df: DataFrame, salt_col: str, n_salts: str, replica_col: str, n_replicas: str
    ) -> DataFrame:
        cell_exprs = {
            salt_col: f"pmod(xxhash64(row, line_no), {n_salts})",
            replica_col: f"explode(sequence(0, {n_replicas} - 1))",
        }
        with_grid = salted_lookup_join(
            df, grid_sizes, ["bucket"], "earlier_crowd", "left"
        )
        return with_grid.select(
            "bucket", *ENTRY_COLUMNS, *aliased_columns(**cell_exprs)
        )

    same_cell = " AND ".join(
        f"{key} = earlier_{key}" for key in ("bucket", "stripe", "tile")
    )
    grid_matches = assign_grid_cells(probes, "stripe", n_stripes, "tile", n_tiles).join(
        _with_earlier_prefix(
            assign_grid_cells(index, "tile", n_tiles, "stripe", n_stripes)
        ),
        expr(f"{same_cell} AND {_matches_earlier_line(max_edits)}"),
        "left_semi",
    )
    return first_pass_matches.union(grid_matches.select(*LINE_KEY))


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 3,
    min_length: int = 30,
    tile_lines: int = TILE_LINES,
) -> DataFrame:
    """Remove lines from each ``text`` that are within ``max_edits`` of an earlier line in the corpus.

    Lines are split on ``\\n`` and ordered by document id, then line number, so the first occurrence is kept. An earlier
    line counts as a match even if it is itself removed. Lines shorter than ``min_length`` code points only match
    exactly, since a few edits would match unrelated text. Blank lines are always kept. Adds the original line count
    (``n_lines``) and the number of exact (``n_copied_lines``) and near duplicates (``n_similar_lines``) removed.

    Null text stays null and has no lines; empty text stays empty. Among duplicate rows, only one keeps its lines. Rows
    with a null id sort last. Other columns are unchanged, and empty input produces empty output.
    """
    df = wrap_with_row_id(docs)
    with working_tables(docs.sparkSession) as store:
        lines = store(_fingerprint_lines(df, max_edits, min_length))
        first_occurrences = lines.groupBy("high", "low").agg(
            *aliased_columns(first="min(struct(row, line_no))", times="count(*)")
        )
        with_first = salted_lookup_join(
            lines,
            store(first_occurrences.filter("times > 1")),
            ["high", "low"],
            "times",
            "left",
        )
        exact_duplicates = with_first.filter("first < struct(row, line_no)")
        distinct_lines = with_first.filter(
            "first IS NULL OR first = struct(row, line_no)"
        )
        entries = _split_skewed_buckets(
            _build_candidate_entries(df, distinct_lines, max_edits, store),
            max_edits,
            tile_lines,
            store,
        )
        near_duplicates = _near_repeats(entries, max_edits, tile_lines, store)
        removals = exact_duplicates.selectExpr(
            "row", "line_no AS copied", "NULL AS similar"
        ).union(near_duplicates.selectExpr("row", "NULL", "line_no"))
        removals_by_doc = materialize(
            removals.groupBy("row").agg(
                *aliased_columns(
                    copied="collect_list(copied)", similar="collect_set(similar)"
                )
            )
        )
    with_removals = with_columns(
        lookup_join(df, removals_by_doc, "row", "left"), lines=SPLIT_LINES_EXPR
    )
    retained_line_numbers = (
        "array_except(sequence(0, size(lines) - 1), concat(copied, similar))"
    )
    output_exprs = {
        "text": f"IF(copied IS NULL, doc.text, concat_ws('\\n', transform({retained_line_numbers}, line_no -> lines[line_no])))",
        "n_lines": "bigint(coalesce(array_size(lines), 0))",
        "n_copied_lines": "bigint(coalesce(array_size(copied), 0))",
        "n_similar_lines": "bigint(coalesce(array_size(similar), 0))",
    }
    return unwrap_doc(with_removals, **output_exprs)
