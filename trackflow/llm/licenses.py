"""Licence recognition sentence by sentence (German et al., 2010), with built-in functions only."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackflow.llm.license_rules import (
    CATEGORIES,
    FALLBACK_RULE,
    KEYWORDS,
    RULES,
    SENTENCE_PATTERNS,
    LicenseRule,
)
from trackflow.llm.spans import let
from trackflow.llm.tasks import text_or_empty

UNKNOWN = "Unknown"
# Notices wrap their lines, so only a blank line ends a sentence. The stop of "v." does not either.
_SENTENCE_END = r"[.!?](?<!\bv\.)[\"')]?\s|\n[^\w\n]*\n"
_LEGAL_TERMS_PATTERN = " (?:licens|copyright|warrant|redistribut)"


def scan_licenses(docs: DataFrame) -> DataFrame:
    """Each row's ``doc_id``, ``licenses``, strictest ``category`` and ``sentence_ids``.

    A text is cut into sentences, and each is normalised and mapped to the identifiers of the known
    sentences in it. One that sounds legal but is not known becomes ``Unknown`` and so breaks a
    rule, as an added clause should; ordinary prose is skipped. The rules are then tried in their
    order on the sequence of identifiers. It is one pass without a shuffle.

    Texts are read whole. A null or empty one, like any without a notice, has no licences and a null
    category. Several licences are listed once each, in the order of the rules. Null and repeated
    ids pass through, one result per row. Other columns are ignored; no documents give no rows.
    """
    ids = let(F.lower(text_or_empty()), _identify_sentences)
    identified = docs.select("doc_id", ids.alias("sentence_ids"))
    matched = identified.withColumn("rules", _match_rules(F.col("sentence_ids")))
    categories = F.array_intersect(F.lit(list(CATEGORIES)), "rules.category")
    return matched.select(
        "doc_id",
        F.array_distinct("rules.license").alias("licenses"),
        F.get(categories, 0).alias("category"),
        "sentence_ids",
    )


def _has_keyword(text: Column) -> Column:
    return reduce(or_, (text.contains(keyword) for keyword in KEYWORDS))


def _identify_sentences(text: Column) -> Column:
    sentences = F.filter(F.split(text, _SENTENCE_END), _has_keyword)
    ids = F.flatten(F.transform(F.transform(sentences, _normalize), _sentence_ids))
    return F.when(_has_keyword(text), ids).otherwise(F.array())


def _normalize(sentence: Column) -> Column:
    """Words between single blanks, with a blank at either end."""
    steps = {
        r"(?<![0-9])\.|\.(?![0-9])": " ",
        r"[^a-z0-9.]+": " ",
        "licenc": "licens",
        r"(?: version | v ?|(?<=gpl)v?)(?=[0-9])": " ",
    }
    sentence = F.concat(F.lit(" "), sentence, F.lit(" "))
    for pattern, replacement in steps.items():
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return sentence


def _sentence_ids(sentence: Column) -> Column:
    """Lines without a full stop run together, so one sentence may hold several known ones."""
    places = [
        F.struct(F.regexp_instr(sentence, F.lit(f"(?:^| )(?:{pattern}) ")), F.lit(name))
        for name, pattern in SENTENCE_PATTERNS.items()
    ]
    known = F.array(*(place.cast("struct<place:int,id:string>") for place in places))
    found = F.sort_array(F.filter(known, lambda entry: entry["place"] > 0))["id"]
    unknown = F.when(sentence.rlike(_LEGAL_TERMS_PATTERN), F.lit([UNKNOWN])).otherwise(
        F.array()
    )
    return let(found, lambda ids: F.when(F.size(ids) > 0, ids).otherwise(unknown))


def _match_rules(ids: Column) -> Column:
    def literal(rule: LicenseRule) -> Column:
        sequence = "".join(f"<{name}>" for name in rule.sentences.split())
        fields = rule._replace(sentences=sequence)._asdict()
        return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))

    def state(rest: Column, matched: Column) -> Column:
        return F.struct(rest.alias("rest"), matched.alias("matched"))

    def attempt(so_far: Column, rule: Column) -> Column:
        rest = F.replace(so_far["rest"], rule["sentences"], F.lit("<>"))
        used = state(rest, F.array_append(so_far["matched"], rule))
        return F.when(so_far["rest"].contains(rule["sentences"]), used).otherwise(
            so_far
        )

    def finish(so_far: Column) -> Column:
        fallback = attempt(so_far, literal(FALLBACK_RULE))
        return F.when(F.size(so_far["matched"]) > 0, so_far).otherwise(fallback)[
            "matched"
        ]

    none = F.array().cast(
        "array<struct<license:string,category:string,sentences:string>>"
    )
    sequence = F.concat(F.lit("<"), F.array_join(ids, "><"), F.lit(">"))
    matched = F.aggregate(
        F.array(*map(literal, RULES)), state(sequence, none), attempt, finish
    )
    return F.when(F.size(ids) > 0, matched).otherwise(none)
