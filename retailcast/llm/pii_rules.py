"""PII entity types, regex patterns for candidate spans, and labeling functions that vote on them.

Patterns use possessive quantifiers on repeated groups and only match from the start of a run, to
avoid deep recursion and catastrophic backtracking on long texts.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from retailcast.llm.expressions import let

DIGIT = "[0-9]"


@dataclass(frozen=True)
class EntityType:
    """A PII entity type whose candidate spans are the matches of ``pattern``.

    ``hint`` is a prefilter regex that must match every text containing a candidate. A candidate
    whose value passes the ``is_certain`` validator is always reported. If there is no validator,
    the classifier decides.
    """

    name: str
    pattern: str
    hint: str
    is_certain: Callable[[Column], Column] | None = None


@dataclass(frozen=True)
class LabelingFunction:
    """A rule that votes positive (1) or negative (-1) on matching candidates of its ``kinds``."""

    name: str
    vote: int
    kinds: tuple[str, ...]
    recognises: Callable[[Column], Column]


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _is_card(value: Column) -> Column:
    """Return whether the digits pass the Luhn check, or null unless there are 12 to 19 of them."""

    def passes_luhn(digits: Column) -> Column:
        def luhn_term(position: Column) -> Column:
            weighted = (F.ascii(F.substring(digits, -position, 1)) - ord("0")) * (
                2 - position % 2
            )
            return F.when(weighted > 9, weighted - 9).otherwise(weighted)

        positions = F.sequence(F.lit(1), F.length(digits))
        total = F.aggregate(
            positions, F.lit(0), lambda acc, position: acc + luhn_term(position)
        )
        return F.when(F.length(digits).between(12, 19), total % 10 == 0)

    return let(_extract_digits(value), passes_luhn)


def _is_iban(value: Column) -> Column:
    def update_mod97(remainder: Column, char: Column) -> Column:
        number = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    rotated = F.regexp_replace(value, "^(.{4})(.*)$", "$2$1")
    return (
        F.aggregate(
            F.regexp_extract_all(rotated, F.lit("[A-Z0-9]"), 0), F.lit(0), update_mod97
        )
        == 1
    )


def _is_ip(value: Column) -> Column:
    return value.rlike(
        r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}"
    )


def _is_phone(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(9, 15)


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_NAME_WORD = r"\p{Lu}\p{Ll}{1,30}+"

KINDS = (
    EntityType(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "@",
        lambda value: F.lit(True),
    ),
    EntityType("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", DIGIT, _is_ip),
    EntityType("card", r"[0-9](?:[\x20-]?[0-9])++", DIGIT, _is_card),
    EntityType("phone", r"\+[0-9][\x20().0-9-]+[0-9]", DIGIT, _is_phone),
    EntityType(
        "number",
        r"(?<![\w.+-])(?:[0-9]{7,19}+|\(?[0-9]{2,5}\)?(?:[\x20./-][0-9]{2,8}){1,4})"
        r"(?![\w@]|\.[0-9])",
        DIGIT,
    ),
    EntityType(
        "iban",
        r"(?<!\w)[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[0-9]{1,3})?\b",
        DIGIT,
    ),
    EntityType(
        "secret",
        r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])(?![0-9-]++(?!\w))[\w+/-]{16,}+",
        DIGIT,
    ),
    EntityType(
        "address", rf"(?<![\w.-])[0-9]{{1,5}}(?:\x20{_NAME_WORD}){{2,4}}\b", DIGIT
    ),
    EntityType(
        "name",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}{{1,30}}+(?:\x20{_NAME_WORD}){{1,2}}\b",
        " ",
    ),
)

# Common given names in English, French, German and Spanish.
GIVEN_NAMES = """
    Alejandro Alexander Alice Ana Andreas Andrew Anna Anne Anthony Antonio Barbara Camille Carlos
    Carmen Catherine Charles Christopher Claire Daniel David Elizabeth Emily Emma Francisco François
    Hans Isabel Isabelle Jacques James Jane Javier Jean Jennifer Jessica John José Joseph Juan Julia
    Jürgen Karen Klaus Laura Linda Louis Lucía Luis Manuel Maria María Marie Mary Matthew Michael
    Michel Miguel Monika Nathalie Nicolas Patricia Paul Peter Petra Philippe Pierre Richard Robert
    Sabine Sarah Sophie Stefan Susan Thomas Ursula William Wolfgang
""".split()
# Common family names in the same languages.
FAMILY_NAMES = """
    Anderson Becker Bernard Brown Davis Dubois Durand Fernández Fischer García Gómez González
    Hernández Hoffmann Jackson Johnson Jones Laurent Lefebvre Leroy López Martin Martínez Meyer
    Miller Moore Moreau Müller Pérez Petit Rodríguez Sánchez Schmidt Schneider Schulz Smith Taylor
    Thompson Wagner Weber Williams Wilson
""".split()
# Street name suffixes.
STREET_WORDS = (
    "Ave Avenue Boulevard Court Drive Lane Place Rd Road Square St Street Way".split()
)
# Words in the names of places, organisations and licences.
INSTITUTION_WORDS = """
    Airport Bank City College Commons Company Corporation County Foundation Hospital Inc Institute
    Lake Licence License Ltd Museum Public River Saint San School States University Version
""".split()
# Prefixes of well-known API key and access token formats.
KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk- sk_live_ xoxb- xoxp-".split()


def _value_matches(pattern: str) -> Callable[[Column], Column]:
    return lambda span: span.value.rlike(pattern)


def _in_gazetteer(words: list[str]) -> Callable[[Column], Column]:
    return _value_matches(f"(?:^| )(?:{'|'.join(words)})(?: |$)")


def _after(cues: str) -> Callable[[Column], Column]:
    """Build a predicate for spans that follow a context cue, with at most two words in between."""
    return lambda span: span.before.rlike(
        rf"(?iu)(?<!\p{{L}})(?:{cues})(?:\W++\w++){{0,2}}\W++\z"
    )


_CONTACT_KINDS = ("email", "phone", "number")
_TITLE = r"\b(?:(?:Dr|Mme|Mr|Mrs|Ms|Prof|Sr|Sra)\.|name is|[Nn]ame:) \z"
_NUMERIC_KINDS = ("ip", "card", "phone", "number")

REGEX_LABELERS = (
    LabelingFunction(
        "well_formed", 1, ("email", "ip", "card", "phone"), lambda span: span.is_certain
    ),
    LabelingFunction(
        "card_shape",
        1,
        ("card", "number"),
        _value_matches(r"^[0-9]{4}(?:[ -]?[0-9]{4}){3}$"),
    ),
    LabelingFunction(
        "phone_shape",
        1,
        ("phone", "number"),
        _value_matches(r"\d{3}\)?[ .-]\d{3}[.-]\d{4}$"),
    ),
    LabelingFunction(
        "national_id_shape",
        1,
        ("number",),
        _value_matches("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"),
    ),
    LabelingFunction("iban_checksum", 1, ("iban",), lambda span: _is_iban(span.value)),
    LabelingFunction(
        "random_key",
        1,
        ("secret",),
        _value_matches("^(?:[^0-9]*+[0-9]++(?=[A-Za-z])){4}"),
    ),
    LabelingFunction(
        "failed_checksum", -1, ("number",), lambda span: ~_is_card(span.value)
    ),
    LabelingFunction(
        "few_digits",
        -1,
        ("number",),
        lambda span: F.length(_extract_digits(span.value)) < 7,
    ),
    LabelingFunction("round_number", -1, ("number",), _value_matches("000[ .]?000$")),
    LabelingFunction(
        "years",
        -1,
        ("number",),
        _value_matches("^(?:19|20)[0-9]{2}[ /-](?:19|20)[0-9]{2}$"),
    ),
    LabelingFunction(
        "joined_words",
        -1,
        ("secret",),
        _value_matches("[a-z]{3}[/_-][a-z]{3}[a-z]*+[/_-]"),
    ),
)
GAZETTEER_LABELERS = (
    LabelingFunction("given_name", 1, ("name",), _in_gazetteer(GIVEN_NAMES)),
    LabelingFunction("family_name", 1, ("name",), _in_gazetteer(FAMILY_NAMES)),
    LabelingFunction("street_word", 1, ("address",), _in_gazetteer(STREET_WORDS)),
    LabelingFunction(
        "key_prefix", 1, ("secret",), _value_matches(f"^(?:{'|'.join(KEY_PREFIXES)})")
    ),
    LabelingFunction(
        "institution", -1, ("name",), _in_gazetteer(INSTITUTION_WORDS + STREET_WORDS)
    ),
)
CONTEXT_LABELERS = (
    LabelingFunction(
        "contact_cue",
        1,
        _CONTACT_KINDS,
        _after("call|contact|e-?mail|fax|mobile|phone|t[eé]l"),
    ),
    LabelingFunction(
        "payment_cue", 1, ("card", "iban", "number"), _after("account|card|iban|visa")
    ),
    LabelingFunction(
        "identity_cue",
        1,
        ("number",),
        _after("birth|born|dob|passport|social security|ssn"),
    ),
    LabelingFunction(
        "secret_cue",
        1,
        ("secret",),
        _after("api_?key|bearer|key|password|secret|token"),
    ),
    LabelingFunction(
        "home_cue", 1, ("address",), _after("address|deliver|lives|living|resides")
    ),
    LabelingFunction("title_cue", 1, ("name",), lambda span: span.before.rlike(_TITLE)),
    LabelingFunction(
        "catalogue_cue",
        -1,
        _NUMERIC_KINDS,
        _after("doi|invoice|isbn|order|serial|sku|version"),
    ),
    LabelingFunction(
        "digest_cue",
        -1,
        ("secret",),
        _after("checksum|commit|digest|hash|md5|sha-?[0-9]+"),
    ),
)
LABELERS = (*REGEX_LABELERS, *GAZETTEER_LABELERS, *CONTEXT_LABELERS)

# Classifier features in addition to entity type and votes. No labeling function votes on these.
SPAN_FEATURES = {
    "is_assigned": lambda span: span.before.rlike(r"[:=]\s*+[\"']?\z"),
    "starts_sentence": lambda span: span.before.rlike(r"(?:^|\n|[.!?]\s)\z"),
    "is_long": lambda span: span.end - span.start >= 16,
    "has_separators": lambda span: span.value.rlike("[0-9][ ./-][0-9]"),
}
