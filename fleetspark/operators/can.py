"""CAN frames decoded against a DBC signal catalog.

The catalog is parsed from DBC text with regular expressions into two small
dimension tables (signals and value labels).  Decoding joins frames to the
signals of their message and cuts each bit field, in either byte order, out of
64-bit words of the payload with built-in functions.  Raw values are exact up
to 2^64 - 1.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetspark.functions.jsontext import evaluate_once
from fleetspark.functions.time import floor_utc, utc_date
from fleetspark.operators.ordered import has_large_key, with_previous

BIT31 = 2**31

# 'BO_ <id> <name>: <bytes> <sender>' (white space before ':' optional)
MESSAGE_LINE = r"^\s*BO_\s+(\d+)\s+(\S+?)\s*:\s*(\d+)\s+(\S+)"
# 'SG_ <name> [M|m<k>|m<k>M] : <start>|<length>@<order><sign> (<factor>,<offset>) [<min>|<max>] "<unit>" <receivers>'
SIGNAL_LINE = (
    r"^\s*SG_\s+(\S+?)\s*(?:\s(M|m\d+M?))?\s*:\s*(\d+)\|(\d+)@([01])([+-])\s*"
    r"\(\s*([^,\s]+)\s*,\s*([^)\s]+)\s*\)\s*\[\s*([^|\s]+)\s*\|\s*([^\]\s]+)\s*\]\s*\"([^\"]*)\""
)
# 'VAL_ <id> <signal> <raw> "<label>" ... ;'
LABEL_LINE = r"^\s*VAL_\s+(\d+)\s+(\S+)\s+(.*?)\s*;\s*$"
LABEL_PAIR = r"(-?\d+)\s+\"([^\"]*)\""
# 'SG_MUL_VAL_ <id> <signal> <selector> <low>-<high>, ... ;'
RANGES_LINE = r"^\s*SG_MUL_VAL_\s+(\d+)\s+(\S+)\s+(\S+)\s+(.*?)\s*;\s*$"
RANGE_PAIR = r"(\d+)\s*-\s*(\d+)"

SIGNAL_COLUMNS = [
    "can_id", "is_extended", "message", "frame_bytes", "sender", "signal", "start_bit",
    "bit_length", "little_endian", "signed", "factor", "offset", "minimum", "maximum",
    "unit", "is_selector", "mux_value",
]
DECODED_COLUMNS = [
    "vehicle_id", "ts", "can_id", "is_extended", "message", "signal", "raw", "value",
]


def _lines(catalog: DataFrame) -> DataFrame:
    return catalog.select(
        "file_name", F.posexplode(F.split("body", r"\r?\n")).alias("line_no", "line")
    )


def _split_id(raw_id: Column) -> tuple[Column, Column]:
    ident = raw_id.cast("bigint")
    is_ext = F.floor(ident / F.lit(BIT31)) % 2 == 1
    return F.when(is_ext, ident - F.lit(BIT31)).otherwise(ident), is_ext


def signal_catalog(catalog: DataFrame) -> DataFrame:
    """One row per SG_ line, with the BO_ message it follows.

    The catalog is a small dimension: a file is read as one text and the
    message of each signal line is the last BO_ line above it.
    """
    lines = _lines(catalog)
    msg = F.when(
        F.col("line").rlike(MESSAGE_LINE),
        F.struct(
            F.regexp_extract("line", MESSAGE_LINE, 1).alias("id"),
            F.regexp_extract("line", MESSAGE_LINE, 2).alias("name"),
            F.regexp_extract("line", MESSAGE_LINE, 3).cast("int").alias("bytes"),
            F.regexp_extract("line", MESSAGE_LINE, 4).alias("sender"),
        ),
    )
    w = Window.partitionBy("file_name").orderBy("line_no").rowsBetween(Window.unboundedPreceding, 0)
    tagged = lines.select("line", F.last(msg, ignorenulls=True).over(w).alias("m"))
    sig = tagged.where(F.col("line").rlike(SIGNAL_LINE) & F.col("m").isNotNull())

    def g(i: int) -> Column:
        return F.regexp_extract("line", SIGNAL_LINE, i)

    can_id, is_ext = _split_id(F.col("m.id"))
    mux = g(2)
    return sig.select(
        can_id.alias("can_id"),
        is_ext.alias("is_extended"),
        F.col("m.name").alias("message"),
        F.col("m.bytes").alias("frame_bytes"),
        F.col("m.sender").alias("sender"),
        g(1).alias("signal"),
        g(3).cast("int").alias("start_bit"),
        g(4).cast("int").alias("bit_length"),
        (g(5) == "1").alias("little_endian"),
        (g(6) == "-").alias("signed"),
        g(7).cast("double").alias("factor"),
        g(8).cast("double").alias("offset"),
        g(9).cast("double").alias("minimum"),
        g(10).cast("double").alias("maximum"),
        g(11).alias("unit"),
        mux.endswith("M").alias("is_selector"),
        F.when(mux.startswith("m"), F.regexp_extract(mux, r"\d+", 0).cast("int")).alias("mux_value"),
    )


def value_labels(catalog: DataFrame) -> DataFrame:
    """One row per (raw, label) pair of every VAL_ line."""
    lines = _lines(catalog).where(F.col("line").rlike(LABEL_LINE))
    rest = F.regexp_extract("line", LABEL_LINE, 3)
    can_id, is_ext = _split_id(F.regexp_extract("line", LABEL_LINE, 1))
    pairs = lines.select(
        can_id.alias("can_id"), is_ext.alias("is_extended"),
        F.regexp_extract("line", LABEL_LINE, 2).alias("signal"),
        F.arrays_zip(
            F.regexp_extract_all(rest, F.lit(LABEL_PAIR), 1).alias("raw"),
            F.regexp_extract_all(rest, F.lit(LABEL_PAIR), 2).alias("label"),
        ).alias("pairs"),
    )
    return pairs.select("can_id", "is_extended", "signal", F.inline("pairs")).select(
        "can_id", "is_extended", "signal", F.col("raw").cast("bigint").alias("raw"), "label"
    )


def selector_ranges(catalog: DataFrame) -> DataFrame:
    """One row per SG_MUL_VAL_ line: the selector of a signal and the selector values at which it is present."""
    lines = _lines(catalog).where(F.col("line").rlike(RANGES_LINE))
    can_id, is_ext = _split_id(F.regexp_extract("line", RANGES_LINE, 1))
    low, high = (F.regexp_extract_all(F.regexp_extract("line", RANGES_LINE, 4), F.lit(RANGE_PAIR), i) for i in (1, 2))
    return lines.select(
        can_id.alias("can_id"), is_ext.alias("is_extended"),
        F.regexp_extract("line", RANGES_LINE, 2).alias("signal"), F.regexp_extract("line", RANGES_LINE, 3).alias("selector"),
        F.arrays_zip(low.cast("array<bigint>").alias("low"), high.cast("array<bigint>").alias("high")).alias("ranges"))


def messages(signals: DataFrame) -> DataFrame:
    """One row per catalog message: (can_id, is_extended, message, frame_bytes)."""
    return signals.groupBy("can_id", "is_extended").agg(
        F.first("message").alias("message"), F.max("frame_bytes").alias("frame_bytes")
    )


# Exact powers of two 2^0 .. 2^72 as DECIMAL(38,0); a double from pow() is not exact there.
POWERS_OF_TWO = [str(2**i) for i in range(73)]


def _pow2(n: Column) -> Column:
    table = F.array(*[F.lit(v).cast("decimal(38,0)") for v in POWERS_OF_TWO])
    return F.element_at(table, n.cast("int") + 1)


def _swap_bytes(x: Column) -> Column:
    """Reverse the byte order of a 64-bit value."""
    parts = []
    for k in range(8):
        byte = F.shiftrightunsigned(x, 8 * k).bitwiseAND(F.lit(0xFF).cast("bigint"))
        parts.append(F.shiftleft(byte, 56 - 8 * k))
    out = parts[0]
    for p in parts[1:]:
        out = out.bitwiseOR(p)
    return out


def payload_words(payload: Column) -> Column:
    """The payload as little-endian 64-bit words (bytes 0-7, 8-15, ...); computed once per frame.

    Each word is read with one hexadecimal conversion and byte-swapped with
    shifts; a short last word holds its bytes in the low end.
    """
    n = F.octet_length(payload)
    words = F.floor((n + 7) / 8).cast("int")

    def word(j: Column) -> Column:
        chunk = F.substring(payload, j * 8 + 1, 8)
        big_endian = F.conv(F.hex(chunk), 16, -10).cast("bigint")
        missing = (F.lit(8) - F.octet_length(chunk)) * 8
        return F.call_function("shiftrightunsigned", _swap_bytes(big_endian), missing.cast("int"))

    return F.when(n > 0, F.transform(F.sequence(F.lit(0), words - 1), word)).otherwise(
        F.array().cast("array<bigint>")
    )


def _shl(x: Column, n: Column) -> Column:
    return F.call_function("shiftleft", x, n)


def field_from_words(words: Column, size: Column, start: Column, length: Column, signed: Column) -> Column:
    """Raw value of a little-endian bit field: bit i is bit (i mod 8) of byte floor(i / 8).

    ``words`` is :func:`payload_words`, ``size`` the payload length in bytes.
    A field of up to 64 bits lies in one word or spans two; unsigned fields
    read as 0 .. 2^length - 1 (exact as DECIMAL(20,0)), signed fields as two's
    complement.  Null when the field's last bit lies beyond the payload.
    """
    bits = length.cast("int")
    w = F.floor(start / 64).cast("int")
    o = (start % 64).cast("int")
    fits = ((start + length) <= size * 8) & (length >= 1) & (length <= 64)
    low = F.call_function("shiftrightunsigned", F.try_element_at(words, w + 1), o)
    high = F.when(o + bits > 64, _shl(F.try_element_at(words, w + 2), 64 - o)).otherwise(
        F.lit(0).cast("bigint")
    )
    masked = low.bitwiseOR(high).bitwiseAND(F.call_function("shiftrightunsigned", F.lit(-1).cast("bigint"), 64 - bits))
    return F.when(fits, _number(masked, bits, signed))


def big_endian_field(words: Column, size: Column, start: Column, length: Column, signed: Column) -> Column:
    """Raw value of a big-endian bit field, whose ``start`` is its most significant bit.

    Bits are numbered as in :func:`field_from_words`, but the field runs on to the lower bits of a
    byte and then to the top of the next byte.  ``words`` holds the payload as big-endian words.
    """
    bits = length.cast("int")
    first = F.floor(start / 8) * 8 + 7 - start % 8
    w, o = F.floor(first / 64).cast("int"), (first % 64).cast("int")
    fits = ((first + length) <= size * 8) & (length >= 1) & (length <= 64)
    rest = F.when(o + bits > 64, F.call_function("shiftrightunsigned", F.try_element_at(words, w + 2), 64 - o))
    top = _shl(F.try_element_at(words, w + 1), o).bitwiseOR(F.coalesce(rest, F.lit(0).cast("bigint")))
    return F.when(fits, _number(F.call_function("shiftrightunsigned", top, 64 - bits), bits, signed))


def _number(masked: Column, bits: Column, signed: Column) -> Column:
    """The lowest ``bits`` of a 64-bit value, whose other bits are 0, as a number."""
    all_ones = F.lit(-1).cast("bigint")
    top_bit = F.call_function("shiftrightunsigned", masked, bits - 1).bitwiseAND(F.lit(1).cast("bigint"))
    extended = F.when((top_bit == 1) & (bits < 64), masked.bitwiseOR(_shl(all_ones, bits))).otherwise(masked)
    dec = "decimal(20,0)"
    unsigned64 = F.when(masked < 0, masked.cast("decimal(21,0)") + _pow2(F.lit(64))).otherwise(
        masked.cast("decimal(21,0)")
    )
    return F.when(signed, extended.cast(dec)).otherwise(
        F.when(bits == 64, unsigned64).otherwise(masked).cast(dec)
    )


def bit_field(payload: Column, start: Column, length: Column) -> Column:
    """Unsigned little-endian bit field of a payload (null when beyond the payload)."""
    return field_from_words(
        payload_words(payload), F.octet_length(payload), start, length, F.lit(False)
    )


def signed_value(unsigned: Column, length: Column) -> Column:
    """Two's complement reading of an unsigned field of ``length`` bits."""
    return F.when(unsigned >= _pow2(length - 1), unsigned - _pow2(length)).otherwise(
        unsigned
    ).cast("decimal(20,0)")


def _with_selector(signals: DataFrame) -> DataFrame:
    """Each signal with the layout of its message's selector (for multiplexed signals)."""
    sel = signals.where("is_selector").select(
        "can_id", "is_extended",
        F.col("start_bit").alias("sel_start"), F.col("bit_length").alias("sel_length"),
    )
    return signals.join(sel, ["can_id", "is_extended"], "left")


# Selectors below selectors: no catalog nests deeper.
MOST_SELECTOR_LEVELS = 6


def _with_conditions(signals: DataFrame, ranges: DataFrame) -> DataFrame:
    """Each signal with ``conditions``: the selectors above it and the values that they must have.

    A signal's selector is the one that ``ranges`` names, otherwise its message's outermost one.
    """
    key = ["can_id", "is_extended"]
    outermost = signals.where("is_selector and mux_value is null").groupBy(*key).agg(F.min("signal").alias("outermost"))
    value = F.col("mux_value").cast("bigint")
    links = signals.where("mux_value is not null").join(outermost, key, "left").join(ranges, [*key, "signal"], "left").select(
        *key, F.col("signal").alias("below"), F.coalesce("selector", "outermost").alias("selector"),
        F.coalesce("ranges", F.array(F.struct(value.alias("low"), value.alias("high")))).alias("ranges"))
    fields = signals.where("is_selector").select(*key, F.col("signal").alias("selector"), "start_bit", "bit_length", "little_endian")
    steps = links.join(fields, [*key, "selector"], "left").select(
        *key, "below", "selector", F.struct("start_bit", "bit_length", "little_endian", "ranges").alias("step"))
    none = F.array().cast(f"array<{steps.schema['step'].dataType.simpleString()}>")
    found = signals.select("*", F.col("signal").alias("below"), none.alias("conditions"))
    for _ in range(MOST_SELECTOR_LEVELS):
        found = found.join(steps, [*key, "below"], "left").withColumn("below", F.col("selector")).withColumn(
            "conditions", F.when(F.col("step").isNull(), F.col("conditions")).otherwise(F.concat("conditions", F.array("step")))
        ).drop("selector", "step")
        if found.where("below is not null").isEmpty():
            return found.drop("below")
    raise ValueError("selectors of the catalog depend on each other in a circle")


def _broadcast_if_small(catalog: DataFrame, most_rows: int = 100_000) -> DataFrame:
    """Part of a catalog, marked for broadcasting unless it has more than ``most_rows`` rows."""
    return catalog if catalog.limit(most_rows + 1).count() > most_rows else F.broadcast(catalog)


def decode(frames: DataFrame, signals: DataFrame, broadcast_limit: int = 100_000, ranges: DataFrame | None = None) -> DataFrame:
    """One row per (frame, emitted signal) with raw and physical value.

    The catalog side is broadcast when it has at most ``broadcast_limit``
    signals (a DBC catalog holds hundreds to a few thousand); otherwise the
    join shuffles on the message key.  ``ranges`` (see :func:`selector_ranges`) tells which
    selector a signal depends on where a message has several, and at which values.
    """
    nested = F.col("is_selector") & F.col("mux_value").isNotNull()
    facts = signals.select(F.lit(1).alias("total"), (~F.col("little_endian")).cast("int").alias("big"), nested.cast("int").alias("nested"))
    if ranges is not None:
        facts = facts.union(ranges.select(F.lit(0), F.lit(0), F.lit(1)))
    total, big_endian, nested = facts.agg(F.sum("total"), F.sum("big"), F.sum("nested")).first()
    if nested:
        none = "can_id bigint, is_extended boolean, signal string, selector string, ranges array<struct<low: bigint, high: bigint>>"
        sig = _with_conditions(signals, signals.sparkSession.createDataFrame([], none) if ranges is None else ranges)
    else:
        sig = _with_selector(signals)
        if big_endian:
            order = signals.where("is_selector").select("can_id", "is_extended", F.col("little_endian").alias("sel_little"))
            sig = sig.join(order, ["can_id", "is_extended"], "left")
    if (total or 0) <= broadcast_limit:
        sig = F.broadcast(sig)
    unpacked = frames.select(
        "*", payload_words(F.col("payload")).alias("__words"), F.octet_length("payload").alias("__size")
    )
    if big_endian:
        unpacked = unpacked.withColumn("__swapped", F.transform("__words", _swap_bytes))
    joined = unpacked.join(sig, ["can_id", "is_extended"])

    def field(start: Column, length: Column, signed: Column, little: Column) -> Column:
        value = field_from_words(F.col("__words"), F.col("__size"), start, length, signed)
        if not big_endian:
            return value
        return F.when(little, value).otherwise(big_endian_field(F.col("__swapped"), F.col("__size"), start, length, signed))

    def holds(step: Column) -> Column:
        value = field(step["start_bit"], step["bit_length"], F.lit(False), step["little_endian"])
        return F.exists(step["ranges"], lambda r: value.between(r["low"], r["high"]))

    if nested:
        present = F.forall("conditions", holds)
    else:
        selector = field(F.col("sel_start"), F.col("sel_length"), F.lit(False), F.col("sel_little") if big_endian else F.lit(True))
        present = F.col("mux_value").isNull() | (selector == F.col("mux_value").cast("decimal(20,0)"))
    fields = evaluate_once(
        joined, raw=field(F.col("start_bit"), F.col("bit_length"), F.col("signed"), F.col("little_endian")), __present=present)
    raw = F.col("raw")
    return fields.where(raw.isNotNull() & F.col("__present")).select(
        "vehicle_id", "ts", "can_id", "is_extended", "message", "signal",
        raw.alias("raw"),
        (raw.cast("double") * F.col("factor") + F.col("offset")).alias("value"),
        "minimum", "maximum",
    )


def label(decoded: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach the VAL_ label of each raw value (null when none)."""
    lab = _broadcast_if_small(labels.select(
        "can_id", "is_extended", "signal", F.col("raw").cast("decimal(20,0)").alias("raw"), "label"
    ))
    return decoded.join(lab, ["can_id", "is_extended", "signal", "raw"], "left").select(
        *DECODED_COLUMNS, "label"
    )


def out_of_range() -> Column:
    """True for decoded values outside their declared [minimum, maximum]; a 0..0 range means none."""
    has_range = ~((F.col("minimum") == 0) & (F.col("maximum") == 0))
    return has_range & ((F.col("value") < F.col("minimum")) | (F.col("value") > F.col("maximum")))


def range_violations(decoded: DataFrame) -> DataFrame:
    """Decoded rows outside their declared range."""
    return decoded.where(out_of_range()).select(*DECODED_COLUMNS, "minimum", "maximum")


def daily_profile(decoded: DataFrame) -> DataFrame:
    """Samples, range, mean and range violations per vehicle, signal and UTC day."""
    return decoded.groupBy("vehicle_id", "signal", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), F.min("value").alias("min_value"), F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"), F.count_if(out_of_range()).alias("violations"),
    ).withColumn("violation_share", F.col("violations") / F.col("samples"))


def with_frame_faults(frames: DataFrame, signals: DataFrame) -> DataFrame:
    """Frames with ``reason``: why a frame cannot be decoded (no catalog message, or too few payload bytes), else null."""
    joined = frames.join(_broadcast_if_small(messages(signals)), ["can_id", "is_extended"], "left")
    return joined.withColumn("reason", F.when(F.col("frame_bytes").isNull(), "unknown_id").when(
        F.octet_length("payload") < F.col("frame_bytes"), "short_payload"))


def unknown_frames(frames: DataFrame, signals: DataFrame) -> DataFrame:
    """Frames that cannot be decoded."""
    return with_frame_faults(frames, signals).where(F.col("reason").isNotNull()).select(
        "vehicle_id", "ts", "can_id", "is_extended", F.octet_length("payload").cast("int").alias("payload_length"), "reason")


def drive_sessions(frames: DataFrame, signals: DataFrame, gap_seconds: int = 600) -> DataFrame:
    """Sessions of each vehicle's frames, parted by silences of more than ``gap_seconds``.

    Frames are first added up in time slots as long as the gap, which no session
    boundary can cut; only these sums are then put in order, however busy a vehicle is.
    """
    facts = with_frame_faults(frames, signals).select(
        "vehicle_id", "ts", F.lit(1).alias("frames"), F.col("reason").isNotNull().cast("int").alias("unknown_frames"))
    bad = range_violations(decode(frames, signals)).select("vehicle_id", "ts", F.lit(1).alias("range_violations"))
    measures = ["frames", "unknown_frames", "range_violations"]
    slots = facts.unionByName(bad, allowMissingColumns=True).groupBy("vehicle_id", floor_utc("ts", gap_seconds).alias("slot")).agg(
        F.min("ts").alias("started_at"), F.max("ts").alias("ended_at"), *(F.sum(m).alias(m) for m in measures))
    in_time = Window.partitionBy("vehicle_id").orderBy("slot")
    silence = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    slots = slots.withColumn("opens", F.coalesce((silence > gap_seconds * 1_000_000).cast("int"), F.lit(1)))
    sessions = slots.withColumn("session", F.sum("opens").over(in_time)).groupBy("vehicle_id", "session").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), *(F.sum(m).alias(m) for m in measures))
    return sessions.select(
        "vehicle_id", "started_at", "ended_at",
        ((F.unix_micros("ended_at") - F.unix_micros("started_at")) / 1_000_000).alias("seconds"),
        *(F.coalesce(m, F.lit(0)).cast("bigint").alias(m) for m in measures))


def daily_levels(decoded: DataFrame) -> DataFrame:
    """Median value and number of samples per vehicle, signal and UTC day."""
    return decoded.groupBy("vehicle_id", "signal", utc_date("ts").alias("day")).agg(
        F.count(F.lit(1)).alias("samples"), _median("value").alias("level"))


def _median(column: str) -> Column:
    """The smallest value that at least half of the values don't exceed."""
    return F.expr(f"percentile_disc(0.5) WITHIN GROUP (ORDER BY {column})")


def drifting_levels(levels: DataFrame, limit: float = 5) -> DataFrame:
    """Daily levels further than ``limit`` times the usual spread from the signal's usual level in the fleet.

    ``levels`` (see :func:`daily_levels`) is read three times, so it should be stored.
    Signals that always read the same have no usual spread and are left out.
    """
    known = levels.join(levels.groupBy("signal").agg(_median("level").alias("centre")), "signal").withColumn(
        "distance", F.abs(F.col("level") - F.col("centre")))
    spread = known.groupBy("signal").agg(_median("distance").alias("spread")).where("spread > 0")
    return known.join(spread, "signal").where(F.col("distance") > limit * F.col("spread")).select(
        "vehicle_id", "signal", "day", "samples", "level", "centre", "spread")


def signal_stats(decoded: DataFrame) -> DataFrame:
    return decoded.groupBy("vehicle_id", "signal").agg(
        F.count(F.lit(1)).alias("samples"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
        F.avg("value").alias("avg_value"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def latest_values(decoded: DataFrame) -> DataFrame:
    """The row with the greatest (ts, raw) per (vehicle, signal)."""
    best = F.max_by(F.struct("ts", "raw", "value"), F.struct("ts", "raw"))
    return decoded.groupBy("vehicle_id", "signal").agg(best.alias("r")).select(
        "vehicle_id", "signal", "r.ts", "r.raw", "r.value"
    )


def resample_minutes(decoded: DataFrame) -> DataFrame:
    """Last value (by ts, then raw) and sample count per (vehicle, signal, UTC minute)."""
    last = F.max_by("value", F.struct("ts", "raw"))
    return decoded.groupBy("vehicle_id", "signal", floor_utc("ts", 60).alias("minute")).agg(
        last.alias("value"), F.count(F.lit(1)).alias("samples")
    )


def frame_gaps(frames: DataFrame, gap_seconds: int = 600, block_hours: int = 1) -> DataFrame:
    """Silences longer than ``gap_seconds`` between consecutive distinct frame times of a message."""
    keys = ["vehicle_id", "can_id", "is_extended"]
    # Frames per message (repeats included) bound the distinct times per message.
    blocks = "even" if has_large_key(frames.select(*keys), keys) else None
    times = frames.select(*keys, "ts").dropDuplicates().select(
        "*", F.unix_micros("ts").alias("tick")
    )
    prev = with_previous(
        times, keys, ["tick"], ["ts"], tick="tick",
        block_ticks=blocks,
    )
    gap = (F.unix_micros("ts") - F.unix_micros("__p1_ts")) / 1_000_000.0
    return prev.where(F.col("__p1_ts").isNotNull() & (gap > gap_seconds)).select(
        *keys, F.col("__p1_ts").alias("gap_start"), F.col("ts").alias("gap_end"),
        gap.alias("gap_seconds"),
    )


def distinct_vehicles_per_day(frames: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct vehicles per UTC day (relative std. error ``rsd``)."""
    return frames.groupBy(utc_date("ts").alias("day")).agg(
        F.approx_count_distinct("vehicle_id", rsd).alias("vehicles")
    )
