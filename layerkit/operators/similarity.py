"""Joining texts that are nearly equal, without comparing all pairs.

Two texts are similar if at most a given share of the longer one's characters
must be inserted, deleted or replaced to get the other.

Where up to two edits are allowed, similar texts become equal when up to two
characters are left out of each. They are looked up by what is then left, so a
word that very many texts share brings nothing together by itself.

Longer texts would have too many such forms. If n edits are allowed
and a text is cut into n + 1 pieces, at least one piece is left whole and turns
up in the other text, shifted by n characters at most. Each text on the left is
therefore looked up by its substrings at those places, each on the right by its
pieces. This finds every similar pair, and the edit distance confirms it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _piece_keys(length: Column, per_edit: int, text_at) -> Column:
    """Look-up keys for a text of ``length``: one per piece, or several where ``text_at`` gives them."""
    longest_partner = F.floor(length * per_edit / (per_edit - 1))
    edits = F.floor(longest_partner / per_edit)

    def keys(i: Column) -> Column:
        start = F.floor(i * length / (edits + 1))
        size = F.floor((i + 1) * length / (edits + 1)) - start
        return F.transform(text_at(start, size, edits), lambda t: F.concat_ws(" ", length, i, t))
    return F.flatten(F.transform(F.sequence(F.lit(0).cast("bigint"), edits), keys))


def _shortened(text: Column, length: Column, omitted: Column) -> Column:
    """Hashes of all that is left of a text without up to ``omitted`` characters, two at most."""
    def without(*places: Column) -> Column:
        starts, ends = [F.lit(0), *places], [*places, length + 1]
        return F.xxhash64(F.concat(*[F.substring(text, (a + 1).cast("int"), (b - a - 1).cast("int")) for a, b in zip(starts, ends)]))

    places, none = F.sequence(F.lit(1).cast("bigint"), length), F.array().cast("array<bigint>")
    pairs = F.flatten(F.transform(places, lambda i: F.transform(F.filter(places, lambda j: j > i), lambda j: without(i, j))))
    return F.array_distinct(F.concat(F.array(F.xxhash64(text)), F.when(omitted > 0, F.transform(places, lambda i: without(i))).otherwise(none),
                                     F.when(omitted > 1, pairs).otherwise(none)))


def candidate_pairs(left: DataFrame, right: DataFrame, per_edit: int = 10) -> DataFrame:
    """Pairs ``left``, ``right`` that share a look-up key, repeats kept: every similar pair and some others."""
    text, length = F.col("text"), F.length("text").cast("bigint")
    lefts, rights = (t.select("text").filter("text != ''").distinct() for t in (left, right))

    def own_piece(start: Column, size: Column, edits: Column) -> Column:
        return F.array(F.substring(text, start.cast("int") + 1, size.cast("int")))

    def nearby(start: Column, size: Column, edits: Column) -> Column:
        first, last = F.greatest(start - edits, F.lit(0)), F.least(start + edits, length - size)
        places = F.when(first <= last, F.sequence(first, last)).otherwise(F.array().cast("array<bigint>"))
        return F.transform(places, lambda s: F.substring(text, s.cast("int") + 1, size.cast("int")))

    longest_partner = F.floor(length * per_edit / (per_edit - 1))
    short = 3 * per_edit - 1  # the longest text with two edits
    lefts_short, rights_short = (t.filter(length <= short).select(text.alias(side), F.explode(
        _shortened(text, length, F.floor(longest_partner / per_edit))).alias("key")) for t, side in ((lefts, "left"), (rights, "right")))

    partner_lengths = F.filter(F.sequence(F.ceil(length * (per_edit - 1) / per_edit), longest_partner),
                               lambda n: F.greatest(length, n) > short)
    wanted = F.flatten(F.transform(partner_lengths, lambda n: _piece_keys(n, per_edit, nearby)))
    pieces = rights.filter(longest_partner > short).select(text.alias("right"), F.explode(_piece_keys(length, per_edit, own_piece)).alias("key"))
    lefts_long = lefts.filter(longest_partner > short).select(text.alias("left"), F.explode(F.array_distinct(wanted)).alias("key"))
    return lefts_short.join(rights_short, "key").unionByName(lefts_long.join(pieces, "key")).select("left", "right")


def similar_texts(left: DataFrame, right: DataFrame, per_edit: int = 10) -> DataFrame:
    """Pairs ``left``, ``right`` of similar texts and their ``distance``.

    Both inputs have a column ``text``. One edit is allowed for every
    ``per_edit`` characters of the longer text. NULL and empty texts have no pairs.
    """
    pairs = candidate_pairs(left, right, per_edit).withColumn("distance", F.levenshtein("left", "right"))
    # Repeats go last, so that only similar pairs are shuffled.
    return pairs.filter(F.col("distance") * per_edit <= F.greatest(F.length("left"), F.length("right"))).distinct()
