"""Match search patterns to rooms without producing a row for every pair of broad pattern and room.

A pattern is *broad* if all its literal substrings are common in room names. Broad patterns are joined to *masked names*
(the `face` column), which keep only characters covered by their literals. Rooms with the same masked name match the
same broad patterns, and masked names have low cardinality. Other patterns are joined to full names via a rare substring.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from termgrid.operators.matching import wildcard_join
from termgrid.operators.skew import join_summary, set_fingerprint, repartition_by_keys
from termgrid.sources.scratch import materialise, materialise_all

# A substring is common if it occurs in at least COMMON_SUBSTRING_DIVISOR of NAME_SAMPLE_SIZE sampled names, which limits
# broad literals to substrings of the sample. These values only affect performance; matches are always exact.
COMMON_SUBSTRING_DIVISOR = 8
NAME_SAMPLE_SIZE = 64

_MASKED_NAME_KEY = ["is_broad", "face"]


class Zones(NamedTuple):
    """Pattern-to-zone and room-to-zone mappings. Joining them on `zone` yields each matching pair exactly once."""

    of_patterns: DataFrame
    of_rooms: DataFrame


def _classify_patterns(patterns: DataFrame, rooms: DataFrame) -> DataFrame:
    sampled_names = (
        rooms.orderBy(F.xxhash64("room"))
        .limit(NAME_SAMPLE_SIZE)
        .agg(F.collect_list(F.lower("room")))
        .scalar()
    )
    is_common = f"size(filter(names, name -> contains(name, piece))) >= {COMMON_SUBSTRING_DIVISOR}"
    with_literals = patterns.withColumns(
        {
            "pieces": F.expr("array_remove(split(room_pattern, '[%_]'), '')"),
            "names": sampled_names,
        }
    )
    return with_literals.selectExpr(
        "room_pattern", "pieces", f"forall(pieces, piece -> {is_common}) AS is_broad"
    )


def _with_masked_names(rooms: DataFrame, classified: DataFrame) -> DataFrame:
    """Return each room twice, by full and masked name. No literal contains the mask `_`, so matches are unaffected."""
    broad_literals = (
        classified.filter("is_broad")
        .select(F.explode("pieces").alias("piece"))
        .agg(F.collect_set("piece"))
    )
    positions = "filter(sequence(0, length(name)), at -> at > 0)"
    match_starts = (
        f"filter({positions}, at -> substring(name, at, length(piece)) = piece)"
    )
    match_spans = f"flatten(transform({match_starts}, at -> sequence(at, at + length(piece) - 1)))"
    covered_positions = f"flatten(transform(filter(pieces, piece -> contains(name, piece)), piece -> {match_spans}))"
    masked_name = f"array_join(transform({positions}, at -> if(array_contains(covered, at), substring(name, at, 1), '_')), '')"
    return (
        repartition_by_keys(rooms, "room")
        .withColumns({"name": F.lower("room"), "pieces": broad_literals.scalar()})
        .withColumn(
            "covered", F.expr(f"explode(array(array_distinct({covered_positions})))")
        )
        .selectExpr(
            *rooms.columns,
            f"stack(2, false, name, true, {masked_name}) AS (is_broad, face)",
        )
    )


def room_zones(patterns: DataFrame, rooms: DataFrame) -> Zones:
    """Map each distinct lower-case `room_pattern` and each room to its zones.

    Each narrow pattern gets its own zone. Broad patterns share zones, which group rooms that match the same set of them.
    """
    classified = _classify_patterns(patterns, rooms)
    classified, masked_rooms = materialise_all(
        classified, _with_masked_names(rooms, classified)
    )
    zone_window = Window.partitionBy(
        *_MASKED_NAME_KEY, F.when(~F.col("is_broad"), F.col("room_pattern"))
    )
    matches = materialise(
        wildcard_join(
            classified.drop("pieces"),
            "room_pattern",
            masked_rooms.select(*_MASKED_NAME_KEY).distinct(),
            "face",
            ["is_broad"],
        ).withColumn("zone", set_fingerprint("room_pattern", over=zone_window))
    )
    zoned_rooms = join_summary(
        masked_rooms,
        matches.select(*_MASKED_NAME_KEY, "zone").distinct(),
        _MASKED_NAME_KEY,
    ).drop(*_MASKED_NAME_KEY)
    return Zones(matches.select("room_pattern", "zone").distinct(), zoned_rooms)
