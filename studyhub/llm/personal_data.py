"""Find and mask personal data: generous proposals, judged by boosted trees.

Standard formats (e-mail and IP addresses, payment cards, international phone
numbers) are checked by their own rules and always count. Looser generators
also propose spans that may or may not be personal: addresses written with
"at" and "dot", phone numbers without country code, identity numbers. Those
overlap freely; gradient-boosted trees score them by their format and the words
around them, and each kind has its own threshold, set on rows that the trees
did not learn from so that lookalikes stay below it.

No table marks personal data, so the trees learn from made-up examples of each
kind and of its lookalikes. The fitted trees are turned into one column
expression, so scoring needs no join and no second pass over the texts.
"""

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from studyhub.llm.common import read_corpus_table
from studyhub.llm.spans import joined_spans, match_spans, replaced

# Matches start where a run starts, or right behind the match before.
_LOCAL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++"
BASE_PATTERNS = {
    "email": _LOCAL + r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
LOOSE_PATTERNS = {
    "spelled_email": _LOCAL + r"\x20?[\[(]at[\])]\x20?[A-Za-z0-9-]++(?:(?:\x20?[\[(]dot[\])]\x20?|\x20\.\x20|\.)[A-Za-z0-9-]++)++",
    "local_phone": r"(?<![0-9+.-])(?<!\+[0-9]{1,3}[\x20.-]?\(?)\(?[0-9]{3}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9])",
    "identity_number": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
_BYTE = r"0*(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
_CUE_WORDS = (
    r"\b(?:tel|phone|telephone|cell|call|mobile|fax|mail|e-?mail|contact|write|reach|ssn|social|identity|number of|born|name"
    r"|telefon|telefonnummer|rufnummer|handy|mobil|anrufen|kontakt|schreib(?:en|t)?|geboren|ausweis|sozialversicherung(?:snummer)?"
    r"|t[ée]l[ée]phone|portable|appel(?:er|ez)|courriel|joindre|[ée]cri(?:re|vez)|n[ée]e?|s[ée]curit[ée] sociale"
    r"|tel[ée]fono|m[óo]vil|celular|llam(?:ar|e|a)|correo|contacto|escrib(?:ir|a|e)|nacid[oa]|seguridad social)\b"
)
_CUES = rf"(?iU){_CUE_WORDS}"
# A lookalike's word counts unless a personal one stands nearer to the span.
_LOOKALIKE_CUES = (
    r"(?isU)\b(?:version|order|part|item|build|isbn|serial|section|page|ref|code|release|model|invoice|ticket|sku|tracking"
    r"|bestellung|bestellnummer|artikel|artikelnummer|rechnung|seite|teil|commande|facture|pi[èe]ce|article|pedido|factura|pieza|p[áa]gina|art[íi]culo)\b"
    rf"(?!.*{_CUE_WORDS})"
)
# Mail addresses that end in letters, area codes and exchanges that are dialled, and identity numbers that are given out.
_WELL_FORMED = (
    r"[\[(]at[\])].*[.\x20\])][A-Za-z]{2,}$|^\(?[2-9][0-9]{2}\)?[\x20.-][2-9][0-9]{2}[\x20.-][0-9]{4}$"
    r"|^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}$"
)
CONTEXT = 24
FEATURES = ["cue", "lookalike_cue", "digits", "distinct_digits", "letters", "dots", "brackets", "leading_zero", "glued", "well_formed", *LOOSE_PATTERNS]
_ROW = "struct<place:int,start:int,end:int,kind:string>"


def _digits(text):
    return F.regexp_replace(text, "[^0-9]", "")


def _luhn(digits):
    """Whether a digit string passes the Luhn check."""
    reverse = F.split(F.reverse(digits), "")
    doubled = F.transform(reverse, lambda d, i: d.cast("int") * (i % 2 + 1))
    return F.aggregate(doubled, F.lit(0), lambda total, d: total + F.when(d > 9, d - 9).otherwise(d)) % 10 == 0


def _is_valid(kind, hit):
    """The rule of a standard format that its pattern can't express."""
    digits = _digits(hit)
    if kind == "ip":
        return hit.rlike(rf"^{_BYTE}(?:\.{_BYTE}){{3}}$")
    if kind == "card":
        return F.when(F.length(digits).between(13, 19), _luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(digits).between(9, 15)
    return F.lit(True)


def _features(kind, hit, before, after):
    """Format and context of a proposed span as numbers, in the order of `FEATURES`."""
    digits = _digits(hit)
    values = [
        before.rlike(_CUES), before.rlike(_LOOKALIKE_CUES), F.length(digits), F.size(F.array_distinct(F.split(digits, ""))),
        F.length(F.regexp_replace(hit, "[^A-Za-z]", "")), F.length(F.regexp_replace(hit, "[^.]", "")), hit.rlike(r"[\[(]"),
        digits.startswith("0"), before.rlike(r"[A-Za-z0-9#/_-]$") | after.rlike(r"^[A-Za-z0-9/_-]"), hit.rlike(_WELL_FORMED),
        *(F.lit(kind == k) for k in LOOSE_PATTERNS),
    ]
    return [F.coalesce(v.cast("double"), F.lit(0.0)) for v in values]


@dataclass
class SpanModel:
    """Fitted trees with their weights, and the score that each kind must reach."""

    trees: list
    thresholds: dict

    def score(self, features):
        """Chance that a span is personal, from an array column of features."""
        margin = F.lit(0.0)
        for weight, tree in self.trees:
            margin = margin + F.lit(weight) * _tree_column(tree, features)
        return 1 / (1 + F.exp(-2 * margin))


def _read_tree(node):
    """A fitted tree as nested tuples `(feature, threshold, left, right)` with numbers as leaves."""
    if node.numDescendants() == 0:
        return node.prediction()
    split = node.split()
    return split.featureIndex(), split.threshold(), _read_tree(node.leftChild()), _read_tree(node.rightChild())


def _tree_column(tree, features):
    if not isinstance(tree, tuple):
        return F.lit(float(tree))
    at, threshold, left, right = tree
    return F.when(features[at] <= threshold, _tree_column(left, features)).otherwise(_tree_column(right, features))


def _made_up_examples(spark, rows):
    """Invented spans of every loose kind with the text around them; `label` 1 is personal, 0 a lookalike.

    No single sign tells them apart. Half of the personal spans have no word
    that announces them and are known by their format; the others may have any
    format. Lookalikes follow a word of their own, also close to a personal
    one, or are glued to other signs, or have no such word and a wrong format.
    """
    pick = lambda salt, options: F.element_at(F.array(*map(F.lit, options)), (F.pmod(F.xxhash64("id", F.lit(salt)), len(options)) + 1).cast("int"))
    number = lambda salt, digits: F.lpad(F.pmod(F.xxhash64("id", F.lit(salt)), 10**digits).cast("string"), digits, "0")
    personal = F.col("label") == 1
    announced = F.pmod(F.xxhash64("id", F.lit("announced")), 2) == 0
    first = lambda salt, right, wrong: F.when(announced, number(salt, 1)).when(personal, pick(salt, right)).otherwise(pick(salt, wrong))
    gap = pick("gap", ["-", " ", "."])
    area = F.concat(first("a", "23456789", "01"), number("a2", 2))
    area = F.when(pick("open", ["(", ""]) == "(", F.concat(F.lit("("), area, F.lit(")"))).otherwise(area)
    phone = F.concat(area, gap, pick("b", "23456789"), number("b2", 2), gap, number("c", 4))
    identity = F.concat(first("d", "1234578", "9"), number("d2", 2), F.lit("-"), pick("e", "123456789"), number("e2", 1), F.lit("-"), pick("f", "123456789"), number("f2", 3))
    mail = F.concat(pick("name", ["ann", "j.doe", "info7", "mei_lin"]), pick("at", [" [at] ", "(at)"]), pick("host", ["example", "mail-5"]), pick("dot", [" [dot] ", "(dot)", "."]), pick("top", ["com", "org", "de"]))
    odd_mail = F.concat(pick("word", ["meet", "array", "x"]), F.lit("(at)"), number("n", 1), F.lit("."), number("m", 1))
    kind = pick("kind", list(LOOSE_PATTERNS))
    hit = (
        F.when(kind == "spelled_email", F.when(personal | (announced & (number("real", 1) < "5")), mail).otherwise(odd_mail))
        .when(kind == "local_phone", phone)
        .otherwise(identity)
    )
    neutral = pick("neutral", ["", "the and of ", "| ", "; ", "und dann ", "et puis ", "y luego ", "(", "12, "])
    cue = (
        F.when(~announced, neutral)
        .when(personal, pick("cue", [
            "call me: ", "tel. ", "phone ", "SSN ", "contact ", "my social number is ", "mail to ", "reach us at ", "Telefon ", "Kontakt: ", "geboren, Ausweis ",
            "téléphone : ", "courriel ", "teléfono ", "correo: ", "see page 4 or call ", "order by phone: ",
        ]))
        .otherwise(pick("other", [
            "version ", "order no. ", "part ", "item ", "serial ", "see section ", "call about order ", "name of part ", "Artikel ", "commande ", "pedido ", "ref#", "build/", "x_", "/",
        ]))
    )
    made = spark.range(rows).withColumn("label", F.pmod(F.xxhash64("id", F.lit("label")), 2).cast("double"))
    made = made.select("id", "label", kind.alias("kind"), hit.alias("hit"), cue.alias("before"), pick("after", [" ", ".", ", ok", ""]).alias("after"))
    by_kind = F.array(*_features("", F.col("hit"), F.col("before"), F.col("after"))[: -len(LOOSE_PATTERNS)], *((F.col("kind") == k).cast("double") for k in LOOSE_PATTERNS))
    return made.select("label", "kind", by_kind.alias("features"), (F.pmod("id", F.lit(4)) == 0).alias("held_out"))


def learn_span_model(spark, examples=4_000, trees=8, depth=3):
    """Fit the trees on three quarters of the examples and set the thresholds on the rest.

    A kind's threshold is 0.5 or, if higher, the score that 99 of 100 of its
    held-out lookalikes stay below.
    """
    made = _made_up_examples(spark, examples).cache()
    wide = made.where(~F.col("held_out")).select("label", *(F.col("features")[i].alias(n) for i, n in enumerate(FEATURES)))
    fitted = GBTClassifier(maxIter=trees, maxDepth=depth, seed=3).fit(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(wide))
    learned = [(w, _read_tree(t._java_obj.rootNode() if hasattr(t, "_java_obj") else t._call_java("rootNode"))) for w, t in zip(fitted.treeWeights, fitted.trees)]
    model = SpanModel(learned, {})
    lookalikes = made.where(F.col("held_out") & (F.col("label") == 0)).groupBy("kind")
    highest = lookalikes.agg(F.percentile(model.score(F.col("features")), 0.99).alias("score")).collect()
    model.thresholds = {k: 0.5 for k in LOOSE_PATTERNS} | {r.kind: max(0.5, r.score) for r in highest}
    made.unpersist()
    return model


def personal_spans(text, model):
    """Array column of `place` (of the kind), `start`, `end`, `kind`, in that order; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    found = [F.array().cast(f"array<{_ROW}>")]
    row = lambda place, kind: lambda s: F.struct(F.lit(place).alias("place"), s["start"], s["end"], F.lit(kind).alias("kind"))
    for place, (kind, pattern) in enumerate(BASE_PATTERNS.items()):
        valid = F.filter(match_spans(text, pattern), lambda s: _is_valid(kind, s["hit"]))
        found.append(F.transform(valid, row(place, kind)))
    for place, (kind, pattern) in enumerate(LOOSE_PATTERNS.items(), len(BASE_PATTERNS)):

        def is_personal(s):
            features = _features(kind, s["hit"], s["before"], s["after"])
            scored = F.transform(F.array(F.array(*features)), model.score)
            return F.get(scored, 0) > model.thresholds[kind]

        found.append(F.transform(F.filter(match_spans(text, pattern, CONTEXT), is_personal), row(place, kind)))
    return F.array_sort(F.concat(*found))


def masked(text, spans):
    """The text with each span replaced by its kind in brackets; of overlapping spans the first names them all."""
    label = lambda s: F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")).alias("label")
    by_start = F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], s["end"], s["kind"])))
    return replaced(text, F.transform(by_start, lambda s: F.struct(s["start"], s["end"], label(s))))


def mask_personal_data(docs):
    """Documents with personal data masked in `text`, and `n_chars` set to the new length where it is a column.

    Null texts stay null, repeated rows stay, and all other columns are kept whatever their names.
    """
    model = learn_span_model(docs.sparkSession)
    row = F.struct("*").alias("row")
    found = docs.select(row, personal_spans(F.col("text"), model).alias("spans"))
    clean = found.select("row", masked(F.col("row.text"), F.col("spans")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return clean.select(*(changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns))


def document_personal_data(spark, tables_dir):
    """Personal data in every document."""
    docs = read_corpus_table(spark, tables_dir, "documents")
    found = docs.select("doc_id", personal_spans(F.col("text"), learn_span_model(spark)).alias("found"))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    base = F.filter("found", lambda s: s["kind"].isin(*BASE_PATTERNS))
    return found.select("doc_id", *map(count, BASE_PATTERNS), F.sha2(joined_spans(base), 256).alias("base_sha256"), joined_spans(F.col("found")).alias("spans"))
