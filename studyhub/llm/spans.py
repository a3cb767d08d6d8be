"""Where a pattern matches in a text, and texts with spans replaced, with built-in functions only.

The time grows with the text and, up to a logarithm, with the number of
matches: positions are running sums over arrays, and a text is cut up once
instead of being searched from its start for every span.
"""

from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int,hit:string>>"
_SPANS_IN_CONTEXT = "array<struct<start:int,end:int,hit:string,before:string,after:string>>"
CHUNK = 1_000


def _let(value, use):
    """`use(value)` with the value computed once."""
    return F.get(F.transform(F.array(value), use), 0)


def running(values, size, combine):
    """Each element of an array combined with all before it.

    Every pass combines elements with those twice as far back as the pass
    before, so `size` elements take about log2(size) passes.
    """
    passes = F.when(size > 1, F.sequence(F.lit(0), F.ceil(F.log2(size)).cast("int") - 1)).otherwise(F.array().cast("array<int>"))

    def reach_back(done, number):
        back = F.pow(F.lit(2), number).cast("int")
        return F.transform(done, lambda value, at: F.when(at >= back, combine(value, F.get(done, at - back))).otherwise(value))

    return F.aggregate(passes, values, reach_back)


def match_spans(text, pattern, context=0):
    """Array of `start`, `end` (code points, end exclusive) and `hit`, leftmost matches without overlap.

    The pattern must not match an empty string. Splitting at the same matches
    gives the texts between them, whose lengths add up to the positions. With
    `context`, `before` holds up to that many characters in front of the match
    and `after` the one behind it; every match must then be at least a third
    as long as the context.
    """
    kind = _SPANS_IN_CONTEXT if context else _SPANS

    def locate(hits, gaps):
        lengths = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: F.length(gap) + F.length(hit))
        ends = running(lengths, F.size(hits), lambda a, b: a + b)

        def span(end, at):
            hit = F.get(hits, at)
            found = [(end - F.length(hit)).alias("start"), end.alias("end"), hit.alias("hit")]
            if context:
                earlier = (F.coalesce(F.concat(F.get(gaps, at - n), F.get(hits, at - n)), F.lit("")) for n in (3, 2, 1))
                found.append(F.right(F.concat(*earlier, F.get(gaps, at)), F.lit(context)).alias("before"))
                found.append(F.left(F.concat(F.get(gaps, at + 1), F.coalesce(F.get(hits, at + 1), F.lit(""))), F.lit(1)).alias("after"))
            return F.struct(*found)

        return F.transform(ends, span)

    def place(hits):
        located = _let(F.split(text, pattern, -1), lambda gaps: locate(hits, gaps))
        return F.when(F.size(hits) > 0, located).otherwise(F.array().cast(kind))

    return _let(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), place)


def replaced(text, spans):
    """The text with each span replaced by its `label`; `spans` have `start`, `end` and `label`, in order of `start`.

    Of spans that overlap, directly or through others, the first one's label stands for all.
    """

    def cut(chunks, start, end):
        first = F.floor(start / CHUNK).cast("int")
        parts = F.slice(chunks, first + 1, F.ceil(end / CHUNK).cast("int") - first)
        return F.when(end > start, F.array_join(parts, "").substr(start - first * CHUNK + 1, end - start)).otherwise("")

    def join(chunks, ends):
        def piece(span, at):
            covered = F.coalesce(F.get(ends, at - 1), F.lit(0))
            return F.when(span["start"] >= covered, F.concat(cut(chunks, covered, span["start"]), span["label"])).otherwise("")

        rest = cut(chunks, F.element_at(ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, piece), ""), rest)

    ends = running(F.transform(spans, lambda span: span["end"]), F.size(spans), F.greatest)
    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return F.when(F.size(spans) > 0, _let(chunks, lambda chunks: _let(ends, lambda ends: join(chunks, ends)))).otherwise(text)


def joined_spans(spans):
    """`kind:start:end` of each span, comma-joined in array order."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
