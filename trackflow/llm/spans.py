"""Column expressions over arrays of spans. They use built-in functions only and need no shuffle."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_UTF32_BOM = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once even if the body uses it inside a loop."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with ``combine``, in O(log n) passes."""

    def scan_level(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")

        def combine_element(value: Column, i: Column) -> Column:
            return F.when(
                i >= stride, combine(F.get(acc, i - stride), value)
            ).otherwise(value)

        return F.transform(acc, combine_element)

    def get_levels(array: Column) -> Column:
        return F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1)

    return let(values, lambda array: F.aggregate(get_levels(array), array, scan_level))


def regex_matches(text: Column, pattern: str, context_chars: int) -> Column:
    """Return each match's ``start``, ``end``, ``value``, and ``before`` and ``after`` context.

    Offsets are in code points, computed as cumulative sums of the match and gap lengths. The
    context on either side is truncated at the adjacent match.
    """

    def build_spans(values: Column, gaps: Column) -> Column:
        lengths = F.transform(
            values, lambda value, i: F.length(gaps[i]) + F.length(value)
        )
        return F.transform(
            prefix_scan(lengths, lambda a, b: a + b),
            lambda end, i: F.struct(
                (end - F.length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                F.right(gaps[i], F.lit(context_chars)).alias("before"),
                F.left(gaps[i + 1], F.lit(context_chars)).alias("after"),
            ),
        )

    def locate_matches(values: Column) -> Column:
        spans = let(F.split(text, pattern), lambda gaps: build_spans(values, gaps))
        return F.when(F.size(values) > 0, spans).otherwise(F.array())

    return let(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with ``[KIND]``. Spans must be sorted by start; overlaps share one tag.

    The text is sliced as UTF-32, whose fixed width allows seeking to an offset without scanning.
    """

    def replace_spans(spans: Column, utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(utf32, 4 * start + 1, 4 * (end - start))
            return F.decode(F.concat(F.lit(_UTF32_BOM), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, i - 1), F.lit(0))
            tag = F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
            return F.when(
                span["start"] >= prev_end,
                F.concat(slice_text(prev_end, span["start"]), tag),
            )

        suffix = slice_text(F.array_max(max_ends), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    def apply_masks(spans: Column) -> Column:
        max_ends = prefix_scan(spans["end"], F.greatest)
        utf32 = F.encode(text, "UTF-32")
        masked = let(
            utf32,
            lambda utf32: let(
                max_ends, lambda max_ends: replace_spans(spans, utf32, max_ends)
            ),
        )
        return F.when(F.size(spans) > 0, masked).otherwise(text)

    return let(spans, apply_masks)


def span_report(spans: Column, base_kinds: Iterable[str]) -> list[Column]:
    """Return a count per base kind, a digest of the base spans, and all spans as ``kind:start:end``."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def serialize_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return F.array_join(entries, ",")

    return [
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(serialize_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        serialize_spans(spans).alias("spans"),
    ]
