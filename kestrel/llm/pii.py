"""Personal data in texts: exact formats, and boosted trees for their look-alikes.

Spans in an exact format (e-mail and IP addresses, card numbers with a valid
check digit, international phone numbers) are always reported.  A wider
generator proposes every number, and every part of a row of numbers, as a card and
as a phone number; boosted trees rate the proposals by format and context, and the
best of those above a threshold are added.  The trees learn from the whole table:
exact formats against numbers that cannot be of the kind, such as dates, prices and
counts.  Look-alikes are neither, so they are not learned from.
Everything that runs over the texts is a column expression on one row.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.llm.quality import once
from kestrel.llm.rows import unpacked

# Exact formats, in the order in which spans with the same start are listed.  A
# match starts at the beginning of a run of its characters or where the last one
# ended, which finds the same spans without trying every character of a run.
IP_PART = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"
EXACT = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
KINDS = list(EXACT)
MOST_DIGITS = 19
# Numbers in a row with their usual separators, unless they are part of a word.  A
# match has a bounded length; its group also holds the numbers after it that can
# belong to a card or phone number that starts in the match.
WINDOW = 32
FIRST, NEXT = r"[+(]?[0-9]++(?!\p{L})", r"(?:[\x20().-]{1,2}[0-9]++(?!\p{L}))"
NUMBERS = rf"(?<![\p{{L}}0-9])(?=({FIRST}{NEXT}{{0,{WINDOW + MOST_DIGITS - 2}}}+)){FIRST}{NEXT}{{0,{WINDOW - 1}}}+"
GROUP = r"[+(]*[0-9]+"
# Matches whose places are found together; lists are copied as they grow.
CHUNK = 512
# Longest country code, with its plus and the separator after it.
COUNTRY_CODE = 5
# Dates, times, years, prices, counts and book numbers, which are never a card or phone number.
YEAR = "(?:1[5-9]|20)[0-9]{2}"
DAY = "[0-3]?[0-9]"
PLAIN = "|".join([
    rf"(?<![0-9.-])(?:{YEAR}([.-]){DAY}\1{DAY}|{DAY}([.-]){DAY}\2{YEAR})(?![.-]?[0-9])",
    "^(?:19|20)[0-9]{2}(?:0[1-9]|1[0-2])(?:0[1-9]|[12][0-9]|3[01])(?:[0-9]{2}){0,3}$", r"^97[89](?:[\x20-]?[0-9]){10}$",
    rf"^{YEAR}(?:[^0-9]+{YEAR})*$", r"^[0-9]+\.[0-9]{1,2}$", r"^[1-9][0-9]{0,2}(?:[\x20.][0-9]{3})+$", "^[0-9]{1,8}$"])
# Parentheses hold an area code: they come first or after a country code.
AREA_CODE = r"^(?:\+?(?:00)?[0-9]{1,3}[^0-9(]*)?\(?[^(]*$"
PROPOSED = ["card", "phone"]
CUES = {
    "card": r"(?i)\b(?:card|visa|credit|debit|carte|karte|tarjeta)\b",
    "phone": r"(?i)\b(?:phone|tel|call|mobile|fax|téléphone|telefon|teléfono)\b",
}
CONTEXT = 24
SPANS = "array<struct<start:int,end:int,value:string>>"

TREES = 10
DEPTH = 3
# Up to the square of this many examples, the trees choose their limits among the values
# of all of them; features have far fewer values.
BINS = 1 << 15
# Share of the exact numbers of a kind that its threshold must keep.
KEPT = 0.95


class Model(NamedTuple):
    """Boosted trees as an expression of the features, and a threshold for each kind."""
    trees: GBTClassificationModel
    thresholds: dict[str, float]


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _valid(kind: str, value: Column) -> Column:
    digits = _digits(value)
    return {
        "email": F.lit(True),
        "ip": value.rlike(rf"^{IP_PART}(?:\.{IP_PART}){{3}}$"),
        "card": F.char_length(digits).between(12, 19) & F.call_function("luhn_check", digits),
        "phone": F.char_length(digits).between(9, 15),
    }[kind]


def located(text: Column, pattern: str) -> Column:
    """All matches as structs of ``start``, ``end`` (code points) and ``value``."""
    none = F.array().cast(SPANS)

    def place(found: Column) -> Column:
        gaps = F.transform(F.split(text, pattern, -1), F.char_length)
        steps = F.arrays_zip(F.slice(gaps, 1, F.size(found)).alias("gap"), found.alias("value"))

        def step(done: Column, x: Column) -> Column:
            start = (done["at"] + x["gap"]).cast("int")
            end = (start + F.char_length(x["value"])).cast("int")
            span = F.struct(start.alias("start"), end.alias("end"), x["value"].alias("value"))
            return F.struct(end.alias("at"), F.array_append(done["spans"], span).alias("spans"))

        def chunks(steps: Column) -> Column:
            def chunk(done: Column, i: Column) -> Column:
                part = F.aggregate(F.slice(steps, i * CHUNK + 1, F.lit(CHUNK)),
                                   F.struct(done["at"].alias("at"), none.alias("spans")), step)
                return once(part, lambda p: F.struct(p["at"].alias("at"), F.array_append(done["parts"], p["spans"]).alias("parts")))
            start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPANS}>").alias("parts"))
            return F.aggregate(F.sequence(F.lit(0), F.floor((F.size(steps) - 1) / CHUNK).cast("int")), start, chunk,
                               lambda done: F.flatten(done["parts"]))

        return F.when(F.size(found) > CHUNK, once(steps, chunks)).when(F.size(found) > 0, F.aggregate(
            steps, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)["spans"]).otherwise(none)

    return once(F.regexp_extract_all(text, F.lit(pattern), 0), place)


def rows_of_numbers(text: Column) -> Column:
    """Matches of ``NUMBERS`` with ``reach``, the numbers that one starting there can extend to,
    and ``lead``, the text right before."""
    def extended(found: Column) -> Column:
        reach = F.regexp_extract_all(text, F.lit(NUMBERS), 1)
        return F.transform(F.arrays_zip(found.alias("row"), reach.alias("reach")), lambda x: F.struct(
            x["row"]["start"].alias("start"), x["row"]["end"].alias("end"), x["reach"].alias("reach"),
            F.substring(text, F.greatest(x["row"]["start"] - CONTEXT, F.lit(0)) + 1,
                        F.least(x["row"]["start"], F.lit(CONTEXT))).alias("lead")))

    return once(located(text, NUMBERS), extended)


def exact_spans(text: Column) -> Column:
    """Spans in an exact format: ``start``, ``order`` (of the kind), ``end``, ``kind``."""
    def of_kind(order: int, kind: str) -> Column:
        good = F.filter(located(text, EXACT[kind]), lambda s: _valid(kind, s["value"]))
        return F.transform(good, lambda s: F.struct(
            s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"),
            F.lit(kind).alias("kind")))

    found = [of_kind(order, kind) for order, kind in enumerate(KINDS)]
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
    # Every format holds a digit or an at sign.
    return F.when(text.rlike("[0-9@]"), F.sort_array(F.concat(*found))).otherwise(none)


def _features(span: Column, kind: str) -> Column:
    """Format and context of a proposal; a leading plus and the check digit are
    left out, so that numbers without them are rated by everything else."""
    digits = _digits(span["value"])
    groups = F.filter(F.split(span["value"], "[^0-9]+"), lambda g: g != "")
    before = span["lead"]
    values = [
        F.lit(PROPOSED.index(kind)), F.char_length(digits), F.size(groups),
        F.array_max(F.transform(groups, F.char_length)), F.char_length(F.get(groups, F.size(groups) - 1)),
        F.size(F.array_distinct(F.split(digits, ""))), F.regexp_count(span["value"], F.lit(r"\.")),
        F.regexp_count(span["value"], F.lit(r"[()]")), before.rlike(CUES[kind]).cast("int"),
        before.rlike(r"[=:#/\\\"'_-]\s*$").cast("int"),
    ]
    return F.array(*[v.cast("double") for v in values])


def _possible(kind: str, value: Column) -> Column:
    """Whether a number could be of the kind at all, with or without its exact format."""
    n = F.char_length(_digits(value))
    fits = {"card": n.between(12, MOST_DIGITS) & ~value.contains("("),
            "phone": n.between(7, 15) & value.rlike(AREA_CODE)}[kind]
    return fits & ~value.rlike(PLAIN)


def _parts(row: Column) -> Column:
    """Every number in a row of numbers, alone and together with those after it."""
    known = F.concat(row["lead"], row["reach"])
    shift = F.char_length(row["lead"])

    def of(groups: Column) -> Column:
        own = F.filter(groups, lambda g: row["start"] + g["start"] < row["end"])
        return F.flatten(F.transform(own, lambda g, i: F.transform(
            F.slice(groups, i + 1, F.lit(MOST_DIGITS)), lambda h: F.struct(
                (row["start"] + g["start"]).alias("start"), (row["start"] + h["end"]).alias("end"),
                F.substring(row["reach"], g["start"] + 1, h["end"] - g["start"]).alias("value"),
                F.substring(known, F.greatest(shift + g["start"] - CONTEXT, F.lit(0)) + 1,
                            F.least(shift + g["start"], F.lit(CONTEXT))).alias("lead")))))

    return F.filter(once(located(row["reach"], GROUP), of),
                    lambda s: F.char_length(_digits(s["value"])) <= MOST_DIGITS)


def _examples(text: Column, exact: Column) -> Column:
    """Numbers with ``kind``, ``label`` and features ``x``: 1 for the exact format, also
    without its country code, 0 for what cannot be of the kind, NULL for look-alikes
    and other pieces of exact numbers."""
    def of(part: Column) -> Column:
        def example(kind: str) -> Column:
            cut = COUNTRY_CODE if kind == "phone" else 0
            same = F.exists(exact, lambda e: (e["kind"] == kind) & (e["end"] == part["end"])
                            & (part["start"] - e["start"]).between(0, cut)) & _possible(kind, part["value"])
            inside = F.exists(exact, lambda e: (e["kind"] == kind) & (e["start"] <= part["start"]) & (part["end"] <= e["end"]))
            other = F.exists(exact, lambda e: _touching(e, part))
            label = F.when(same, 1.0).when(inside, None).when(other | ~_possible(kind, part["value"]), 0.0)
            return F.struct(F.lit(kind).alias("kind"), label.alias("label"), _features(part, kind).alias("x"))
        return F.array(*map(example, PROPOSED))

    return F.flatten(F.transform(F.flatten(F.transform(rows_of_numbers(text), _parts)), of))


def _touching(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def _rating(model: GBTClassificationModel, x: Column) -> Column:
    """The sum of the trees, each a nest of comparisons."""
    def branch(node) -> Column:
        if node.getClass().getSimpleName() == "LeafNode":
            return F.lit(float(node.prediction()))
        split = node.split()
        return F.when(F.get(x, F.lit(split.featureIndex())) <= split.threshold(),
                      branch(node.leftChild())).otherwise(branch(node.rightChild()))

    parts = [branch(tree._java_obj.rootNode()) * weight
             for tree, weight in zip(model.trees, model.treeWeights)]
    return sum(parts[1:], parts[0])


def examples(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """How often (``n``) each example occurs in all texts: ``kind``, ``label``, ``x``.

    The features are small whole numbers, so examples repeat and their distinct values
    stay few, however many texts there are.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    found = docs.select(F.col(text_col).alias("text")).where(text.rlike("[0-9]")).select(
        once(exact_spans(text), lambda e: _examples(text, e)).alias("p"))
    return (found.select(F.explode("p").alias("p")).select("p.*").where("label is not null")
            .groupBy("kind", "label", "x").agg(F.count("*").alias("n")))


def fit(docs: DataFrame, text_col: str = "text") -> Model | None:
    """Boosted trees for proposals, or None when the texts have no exact number to learn from.

    All texts fit the trees and set the thresholds: the trees' own limit of 0, or lower
    where that is needed to keep ``KEPT`` of the exact numbers of a kind.
    """
    rows = examples(docs, text_col).cache()
    counts = {(r.kind, r.label): r.n for r in rows.groupBy("kind", "label").agg(F.sum("n").alias("n")).collect()}
    known = [k for k in PROPOSED if (k, 1.0) in counts and (k, 0.0) in counts]
    if not known:
        rows.unpersist()
        return None
    # Both labels of a kind weigh the same, however rare its exact numbers are.
    weight = F.coalesce(*[F.when((F.col("kind") == k) & (F.col("label") == label), 1000.0 / counts[k, label])
                          for k in known for label in (0.0, 1.0)])
    train = rows.where(F.col("kind").isin(known)).select(
        "label", array_to_vector("x").alias("features"), (F.col("n") * weight).alias("weight"))
    trees = GBTClassifier(maxIter=TREES, maxDepth=DEPTH, maxBins=BINS, seed=1, weightCol="weight").fit(train)
    level = F.round(_rating(trees, F.col("x")), 2)
    rated = rows.where("label = 1").groupBy("kind", level.alias("level")).agg(F.sum("n").alias("n")).collect()
    rows.unpersist()
    thresholds = {}
    for kind in known:
        kept, thresholds[kind] = 0, 0.0
        for r in sorted((r for r in rated if r.kind == kind), key=lambda r: -r.level):
            if kept < KEPT * counts[kind, 1.0]:
                thresholds[kind] = min(0.0, r.level - 0.005)
            kept += r.n
    return Model(trees, thresholds)


def _added_spans(text: Column, exact: Column, model: Model) -> Column:
    """The best numbers above the threshold of a kind, away from all exact spans.

    Among overlapping ones a number in exact format comes first (its neighbours
    hid it from the exact patterns), then the higher rating, then the longer.
    """
    def rated(part: Column) -> Column:
        def as_kind(kind: str, limit: float) -> Column:
            plus = part["value"].startswith("+") if kind == "phone" else F.lit(True)
            over = F.round(_rating(model.trees, _features(part, kind)) - limit, 2)
            return F.when(_possible(kind, part["value"]), F.struct(
                (plus & _valid(kind, part["value"])).alias("sure"), over.alias("over"),
                F.char_length(part["value"]).alias("length"), (-part["start"]).alias("before"),
                F.lit(KINDS.index(kind)).alias("order"), F.lit(kind).alias("kind"), part["value"].alias("value")))
        return F.array(*[as_kind(kind, limit) for kind, limit in model.thresholds.items()])

    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def chosen(row: Column, taken_to: Column) -> Column:
        end = row["start"] + F.char_length(row["reach"])
        near = F.filter(exact, lambda e: (e["start"] < end) & (row["start"] < e["end"]))
        free = once(near, lambda near: F.filter(_parts(row), lambda s: (s["start"] >= taken_to) & ~F.exists(
            near, lambda e: _touching(e, s))))
        good = F.filter(F.flatten(F.transform(free, rated)), lambda r: r["over"] >= 0)

        # Numbers taken are blanked out in the row, so that no other can overlap them.
        def take(done: Column, r: Column) -> Column:
            start = -r["before"]
            at = start - row["start"] + 1
            span = F.struct(start.alias("start"), r["order"].alias("order"), (start + r["length"]).alias("end"),
                            r["kind"].alias("kind"))
            return F.when(F.substring(done["left"], at, r["length"]) == r["value"], F.struct(
                F.overlay(done["left"], F.repeat(F.lit("_"), r["length"]), at).alias("left"),
                F.array_append(done["spans"], span).alias("spans"))).otherwise(done)

        return F.aggregate(F.sort_array(good, asc=False), F.struct(row["reach"].alias("left"), none.alias("spans")),
                           take, lambda done: done["spans"])

    # A number that starts in one row may reach into the next, which then begins after it.
    def step(done: Column, row: Column) -> Column:
        return once(chosen(row, done["to"]), lambda spans: F.struct(
            F.greatest(done["to"], F.coalesce(F.array_max(F.transform(spans, lambda s: s["end"])), F.lit(0))).alias("to"),
            F.concat(done["spans"], spans).alias("spans")))

    rows = F.filter(rows_of_numbers(text), lambda s: F.char_length(_digits(s["reach"])) >= 7)
    return F.aggregate(rows, F.struct(F.lit(0).alias("to"), none.alias("spans")), step, lambda done: done["spans"])


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep_text: bool = True) -> DataFrame:
    """``docs`` with ``exact`` and ``spans``, arrays of ``start``, ``order``, ``end``, ``kind``.

    Positions count code points from 0, the end is exclusive, and the arrays are
    sorted by start and kind.  ``spans`` holds all of ``exact`` and the added
    look-alikes.  NULL and empty texts have no spans; repeated rows get the same
    spans.  Result columns replace input columns of the same name.
    """
    model = fit(docs, text_col)
    text = F.coalesce(F.col("text"), F.lit(""))
    kept = docs if keep_text else docs.drop(text_col)
    packed = docs.select(F.struct(*kept.columns).alias("row"), F.col(text_col).alias("text"))

    def both(exact: Column) -> Column:
        spans = exact
        if model is not None and model.thresholds:
            spans = F.when(text.rlike("[0-9]"), F.sort_array(F.concat(exact, _added_spans(text, exact, model)))) \
                .otherwise(exact)
        return F.struct(exact.alias("exact"), spans.alias("spans"))

    found = packed.withColumn("found", once(exact_spans(text), both))
    return unpacked(found, exact=F.col("found.exact"), spans=F.col("found.spans"))


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with each span replaced by its kind, as in ``<EMAIL>``.

    Spans that overlap count as one, named after the first.
    """
    def step(done: Column, s: Column) -> Column:
        piece = F.concat(F.substring(text, done["at"] + 1, s["start"] - done["at"]),
                         F.lit("<"), F.upper(s["kind"]), F.lit(">"))
        parts = F.when(s["start"] >= done["at"], F.array_append(done["parts"], piece)).otherwise(done["parts"])
        return F.struct(F.greatest(done["at"], s["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    whole = F.aggregate(spans, start, step, lambda done: F.concat(
        F.array_join(done["parts"], ""), F.substring(text, done["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)
