"""PII kind definitions: candidate span patterns and weak supervision labeling functions."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from trackflow.llm.spans import let

# Gazetteers: common English, German, French and Spanish names, and other PII indicators.
GIVEN_NAMES = """
    alice andreas anna antonio barbara carlos carmen catherine charles daniel david elizabeth emma
    francisco hans isabel jacques james jane javier jean jennifer john jose joseph juan julia
    klaus laura linda luis manuel maria marie mary michael michel nicolas patricia paul peter
    pierre richard robert sarah sophie stefan susan thomas ursula william wolfgang
""".split()
FAMILY_NAMES = """
    anderson becker bernard brown davis doe dubois durand fernandez fischer garcia gonzalez
    hoffmann jackson johnson jones lee lefebvre leroy lopez martin martinez meyer miller moore
    moreau müller perez petit rodriguez sanchez schmidt schneider smith taylor wagner weber
    williams wilson
""".split()
TOP_LEVEL_DOMAINS = (
    "at ca ch com de edu es eu fr gov info io it net nl org uk us".split()
)
STREET_WORDS = (
    "avenue ave boulevard blvd court drive lane place road rd street way".split()
)
# Prefixes of the major card networks, and common country calling codes.
CARD_PREFIXES = "34 35 37 4 51 52 53 54 55 6011 65".split()
CALLING_CODES = "1 31 32 33 34 39 41 43 44 49 52 55 61 7 81 86 91".split()
# Keywords indicating that the number or name after them is not PII.
NON_PII_KEYWORDS = """
    build chapter figure invoice isbn order part published release section serial sku the ticket
    tracking updated version
""".split()

LABELERS = ("regex", "gazetteer", "context")
Test = Callable[[Column], Column]


def _any_of(words: list[str]) -> str:
    return f"(?:{'|'.join(words)})"


def _regex_predicate(pattern: str) -> Test:
    return lambda value: value.rlike(pattern)


def _constant_predicate(result: bool | None) -> Test:
    return lambda _: F.lit(result).cast("boolean")


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _is_ip(value: Column) -> Column:
    octet = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
    return F.forall(F.split(value, r"\."), lambda part: part.rlike(f"^{octet}$"))


def _is_card(value: Column) -> Column:
    def passes_luhn(reversed_digits: Column) -> Column:
        def weight_digit(digit: Column, index: Column) -> Column:
            doubled = F.translate(digit, "0123456789", "0246813579")
            return F.when(index % 2 == 1, doubled).otherwise(digit).cast("int")

        weighted_digits = F.transform(F.split(reversed_digits, ""), weight_digit)
        checksum = F.aggregate(weighted_digits, F.lit(0), lambda acc, x: acc + x)
        return F.when(
            F.length(reversed_digits).between(12, 19), checksum % 10 == 0
        ).otherwise(False)

    return let(F.reverse(_digits(value)), passes_luhn)


def _is_known_name(value: Column) -> Column:
    has_given_name = value.rlike(f"(?iu)^{_any_of(GIVEN_NAMES)} ")
    has_family_name = value.rlike(f"(?iu) {_any_of(FAMILY_NAMES)}$")
    return F.when(has_given_name == has_family_name, has_given_name)


@dataclass(frozen=True)
class PiiKind:
    """Detection rules for one kind of PII.

    ``pattern`` finds candidate spans in texts that match the ``hint`` prefilter. A predicate may
    return null to abstain.

    If ``base`` is set, a span that passes ``well_formed`` is reported as that kind regardless of
    the other votes. Any other span is reported as ``name`` if the classifier accepts it.
    """

    name: str
    hint: str | None
    pattern: str
    well_formed: Test
    listed: Test
    cues: str
    base: str | None = None

    def votes(self, match: Column) -> list[Column]:
        """Return a vote from each of the ``LABELERS``: 1 (PII), 0 (abstain) or -1 (not PII)."""
        left_context = F.lower(match["before"])
        has_pii_cue = left_context.rlike(
            rf"\b{_any_of(self.cues.split())}\b(?:\W+\w+){{0,2}}\W*$"
        )
        has_non_pii_cue = left_context.rlike(
            rf"\b{_any_of(NON_PII_KEYWORDS)}(?: no| number)?\W*$"
        )
        context_label = F.when(has_non_pii_cue, False).when(has_pii_cue, True)
        labels = (
            self.well_formed(match["value"]),
            self.listed(match["value"]),
            context_label,
        )
        return [F.coalesce(2 * label.cast("int") - 1, F.lit(0)) for label in labels]


# Lookbehinds and possessive quantifiers keep matching linear-time and prevent stack overflows on
# very long character runs, without changing what a pattern matches.
PII_KINDS = (
    PiiKind(
        name="email",
        base="email",
        hint="@",
        pattern=r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++"
        r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        well_formed=_constant_predicate(True),
        listed=_regex_predicate(rf"(?i)\.{_any_of(TOP_LEVEL_DOMAINS)}$"),
        cues="contact email mail write",
    ),
    PiiKind(
        name="iplike",
        base="ip",
        hint="[0-9]",
        pattern=r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        well_formed=_is_ip,
        listed=lambda value: F.when(
            value.rlike(r"^(?:0|10|127|192\.168|255)\."), False
        ),
        cues="address client host ip login",
    ),
    PiiKind(
        name="cardlike",
        base="card",
        hint="[0-9]",
        pattern=r"[0-9](?:[\x20-]?[0-9])++",
        well_formed=_is_card,
        listed=lambda value: _digits(value).rlike(
            f"^(?=.{{15,16}}$){_any_of(CARD_PREFIXES)}"
        ),
        cues="amex card credit mastercard visa",
    ),
    PiiKind(
        name="phonelike",
        base="phone",
        hint="[0-9]",
        pattern=r"\+[0-9][\x20().0-9-]+[0-9]",
        well_formed=lambda value: F.length(_digits(value)).between(9, 15),
        listed=lambda value: _digits(value).rlike(
            f"^(?=.{{7,18}}$){_any_of(CALLING_CODES)}"
        ),
        cues="call fax mobile phone tel",
    ),
    PiiKind(
        name="localphone",
        hint="[0-9]",
        pattern=r"(?<![0-9+(]|[0-9][ .-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b",
        well_formed=_regex_predicate(r"^\(?[2-9][0-9]{2}\W+[2-9][0-9]{2}[.-]"),
        listed=lambda value: F.when(
            value.rlike(r"^\(?8(?:00|33|44|55|66|77|88)"), False
        ),
        cues="call fax mobile phone tel",
    ),
    PiiKind(
        name="ssn",
        hint="[0-9]",
        pattern=r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        well_formed=_regex_predicate(r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)"),
        listed=_constant_predicate(None),
        cues="security social ssn taxpayer",
    ),
    PiiKind(
        name="address",
        hint="[0-9]",
        pattern=r"(?<![^\s(])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,3}",
        well_formed=_constant_predicate(None),
        listed=_regex_predicate(rf"(?i) {_any_of(STREET_WORDS)}\b"),
        cues="address home live lives ship",
    ),
    PiiKind(
        name="person",
        hint=None,
        pattern=r"\p{Lu}(?<!\p{L}\p{Lu})\p{Ll}++ (?:\p{Lu}\. )?\p{Lu}\p{Ll}++(?! \p{Lu}\p{Ll})",
        well_formed=lambda value: F.when(value.rlike(r"^\S{13}|\S{17}$"), False),
        listed=_is_known_name,
        cues="author contact dear dr mr mrs ms name patient signed",
    ),
)
