"""Regex generators for candidate PII spans, and the format and context features used to classify them.

The patterns use possessive quantifiers and match only from the start of a run of their characters. They find the
same matches as their backtracking equivalents, but in linear time and without recursion, however long a run is.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from hpcledger.llm.columns import bind_once, cumulative_sum, total

CONTEXT_BEFORE, CONTEXT_AFTER = 28, 10

# Context keywords that indicate each kind of value, in English, German, French and Spanish.
MAIL_CUES = "mail|contact|write|reach|kontakt|courriel|correo"
NETWORK_CUES = "ip|ipv6|mac|host|client|device|login"
PAYMENT_CUES = "card|visa|iban|account|konto|karte|carte|compte|tarjeta|cuenta"
PHONE_CUES = (
    "phone|telephone|tel|call|mobile|fax|telefon|handy|téléphone|teléfono|móvil"
)
IDENTITY_CUES = (
    "ssn|social security|passport|insurance|tax id|ausweis|passeport|pasaporte"
)
BIRTH_CUES = "born|birth|birthday|dob|geboren|naissance|nacimiento"
PASSWORD_CUES = (
    "password|passwd|pwd|passphrase|passwort|kennwort|mot de passe|contraseña"
)
SECRET_CUES = f"token|secret|key|apikey|bearer|{PASSWORD_CUES}"
ADDRESS_CUES = "address|lives|living|resides|home|ship to|adresse|anschrift|wohnt|habite|dirección|vive"
NON_PII_CUES = "order|invoice|version|isbn|commit|checksum|sha|serial|part|total|price|ticket|published|section"
UNITS = "%|€|usd|eur|km|kg|bytes|units|people"


def _extract_digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _passes_luhn(value: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])[digit.cast("int")]
        return F.when(position % 2 == 0, digit.cast("int")).otherwise(doubled)

    reversed_digits = F.reverse(F.regexp_extract_all(value, F.lit("[0-9]"), 0))
    has_valid_checksum = total(F.transform(reversed_digits, weight_digit)) % 10 == 0
    return F.when(
        F.length(_extract_digits(value)).between(14, 19), has_valid_checksum
    ).otherwise(False)


def _has_valid_octets(value: Column) -> Column:
    return F.forall(
        F.split(value, r"\."),
        lambda octet: octet.rlike(r"\A0*+(?:25[0-5]|2[0-4][0-9]|1?[0-9]{0,2})\z"),
    )


def _has_phone_length(value: Column) -> Column:
    return F.length(_extract_digits(value)).between(10, 15)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates candidates from the leftmost non-overlapping matches of a pattern.

    A generator with a ``proof`` validator needs no model: valid matches are kept and the rest are dropped.
    """

    kind: str
    pattern: str
    cues: str | None = None
    proof: Callable[[Column], Column] | None = None


def _with_word_boundaries(pattern: str) -> str:
    return f"(?<![A-Za-z0-9_])(?:{pattern})(?![A-Za-z0-9_])"


_LOCAL_PART = "[A-Za-z0-9._%+-]"
_SPELLED_AT = r" ?[\[(]at[\])] ?"
_SPELLED_DOT = r" ?[\[(]dot[\])] ?| dot "

# House number and street name in English, French, German and Spanish formats.
_NAME = r"\p{Lu}[\p{L}-]{1,30}"
_STREET_ADDRESSES = (
    rf"[0-9]{{1,5}}[A-Za-z]? (?:{_NAME} ){{1,3}}(?:Street|Avenue|Road|Lane|Boulevard|Terrace|St|Ave|Rd|Blvd)",
    rf"[0-9]{{1,4}},? (?:rue|avenue|boulevard|chemin|impasse) (?:de la |du |des |de |d')?{_NAME}(?: {_NAME})?",
    rf"{_NAME}(?:straße|strasse|str\.|weg|platz|allee|gasse| Straße) [0-9]{{1,3}}[a-z]?",
    rf"(?:Calle|Avenida|Plaza|Paseo) (?:de la |del |de )?{_NAME}(?: {_NAME})?,? [0-9]{{1,3}}",
)

# A list of phone numbers, where only the first is preceded by a cue.
_LISTED_NUMBER = r"(?:\([0-9]{3}\) ?|[0-9]{3}[.-])?[0-9]{3}[.-][0-9]{4}"
_NUMBER_LIST = rf"{_LISTED_NUMBER}(?:(?:[,;]? (?:or |and |/ )?|/){_LISTED_NUMBER})++"

# Access token prefixes of widely used services.
_TOKEN_PREFIXES = "gh[pousr]_|github_pat_|glpat-|xox[abprs]-|sk-|[rs]k_live_|[rs]k_test_|AKIA|ASIA|AIza|hf_|npm_|pypi-"
_JWT = r"eyJ[A-Za-z0-9_-]{8,}+(?:\.[A-Za-z0-9_-]{8,}+){2}"

# Match the assignment operator first and then look behind for the keyword, which is much cheaper.
_PASSWORD_ASSIGNMENT = rf"""[=:](?<=(?iu:{PASSWORD_CUES})["']? ?[=:])"""
_PASSWORD = (
    rf"""(?<=["'])(?<={_PASSWORD_ASSIGNMENT} ?["'])[^"'\n]{{4,128}}+(?=["'])"""
    rf"""|(?<={_PASSWORD_ASSIGNMENT} ?)[^\s"'=][^\s"']{{3,}}+"""
)

GENERATORS = (
    CandidateGenerator(
        "email",
        rf"(?:\G|(?<!{_LOCAL_PART})){_LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        proof=lambda _: F.lit(True),
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", proof=_has_valid_octets
    ),
    CandidateGenerator("card", "[0-9](?:[ -]?[0-9])++", proof=_passes_luhn),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", proof=_has_phone_length),
    CandidateGenerator(
        "mailbox",
        rf"(?i)(?<!{_LOCAL_PART}){_LOCAL_PART}++(?:{_SPELLED_AT}[a-z0-9-]++(?:(?:{_SPELLED_DOT}|\.)[a-z0-9-]++)++"
        rf"| at [a-z0-9-]++(?:(?:{_SPELLED_DOT})[a-z0-9-]++)++)",
        MAIL_CUES,
    ),
    CandidateGenerator(
        "device",
        _with_word_boundaries(
            "[0-9A-Fa-f]{1,4}(?::[0-9A-Fa-f]{0,4}){1,6}:[0-9A-Fa-f]{1,4}"
        ),
        NETWORK_CUES,
    ),
    CandidateGenerator(
        "account",
        _with_word_boundaries(
            "[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?|[0-9]{4}(?:[ .-][0-9]{4}){3}|[0-9]{8,19}"
        ),
        PAYMENT_CUES,
    ),
    CandidateGenerator(
        "telephone",
        _with_word_boundaries(r"[+(]?[0-9][ ()./0-9-]{5,16}[0-9]"),
        PHONE_CUES,
    ),
    CandidateGenerator(
        "identity",
        _with_word_boundaries(
            "[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}|[A-Z]{1,2}[0-9]{6,9}[A-Z]?"
        ),
        IDENTITY_CUES,
    ),
    CandidateGenerator(
        "birthday",
        _with_word_boundaries("[0-9]{1,4}[./-][0-9]{1,2}[./-][0-9]{2,4}"),
        BIRTH_CUES,
    ),
    CandidateGenerator(
        "secret",
        "(?<![A-Za-z0-9_-])(?=[A-Za-z_-]*+[0-9])[A-Za-z0-9_-]{20,}+",
        SECRET_CUES,
    ),
    CandidateGenerator(
        "address", _with_word_boundaries("|".join(_STREET_ADDRESSES)), ADDRESS_CUES
    ),
    CandidateGenerator("telephone", _with_word_boundaries(_NUMBER_LIST), PHONE_CUES),
    CandidateGenerator(
        "secret",
        "(?<![A-Za-z0-9+/])(?=[A-Za-z0-9]*+[+/=])[A-Za-z0-9+/]{20,}+={0,2}",
        SECRET_CUES,
    ),
    CandidateGenerator(
        "token",
        f"(?<![A-Za-z0-9_-])(?:(?:{_TOKEN_PREFIXES})[A-Za-z0-9_-]{{16,}}+|{_JWT})",
        SECRET_CUES,
    ),
    CandidateGenerator("password", _PASSWORD, PASSWORD_CUES),
)

# Texts that don't match this pattern skip candidate generation entirely.
PREFILTER_PATTERN = (
    rf"[0-9@_+/=]|[\[( ](?i:at[\])]|dot[\]) ])|{_PASSWORD_ASSIGNMENT}|{_TOKEN_PREFIXES}"
)


def generate_candidates(text: Column) -> Column:
    """Return an array of candidate spans from all generators. Spans from different generators may overlap.

    Each struct has ``start``, ``generator``, ``end``, ``proven`` (whether it passed a validator), ``value``, and
    the surrounding context in ``before`` and ``after``.
    """

    def passes_validation(candidate: Column) -> Column:
        validators = {
            index: generator.proof
            for index, generator in enumerate(GENERATORS)
            if generator.proof
        }
        results = [
            F.when(candidate["generator"] == i, validate(candidate["value"]))
            for i, validate in validators.items()
        ]
        return F.coalesce(*results, F.lit(True))

    searches = F.array(*[_find_matches(text, generator) for generator in GENERATORS])
    candidates = F.filter(
        F.flatten(F.transform(searches, _with_offsets)), passes_validation
    )
    return F.when(text.rlike(PREFILTER_PATTERN), candidates).otherwise(F.array())


def get_pii_kind(candidate: Column) -> Column:
    """Return the kind of PII that the candidate's generator detects."""
    return F.lit([generator.kind for generator in GENERATORS])[candidate["generator"]]


def features(candidate: Column) -> Column:
    """Return an array of numeric features describing a candidate's format and surrounding context."""
    value = candidate["value"]
    before = F.lower(candidate["before"])
    after = F.lower(candidate["after"])
    cues = {
        index: generator.cues
        for index, generator in enumerate(GENERATORS)
        if generator.cues
    }
    has_generator_cue = F.coalesce(
        *[
            F.when(candidate["generator"] == i, _contains_cue(before, words))
            for i, words in cues.items()
        ]
    )
    format_features = [
        *[candidate["generator"] == index for index in cues],
        F.length(value),
        *[
            F.regexp_count(value, F.lit(pattern))
            for pattern in ("[0-9]", "[0-9]+", "[A-Z]", "[g-z]", r"\.", "-", " ", ":")
        ],
        *[
            F.length(F.regexp_extract(value, pattern, 0))
            for pattern in ("[0-9]+", r"(?<![0-9])[0-9]++\z")
        ],
        value.rlike(r"[\[(]"),
        value.startswith("+"),
        value.rlike(r"\A\p{L}?\p{Ll}++[.,;]?\z"),
        value.rlike(r"\A(?:[$%]?[<{].*[>}]|\$[A-Z_]++|[*x.]++)\z"),
        _passes_luhn(value),
    ]
    context_features = [
        has_generator_cue,
        _contains_cue(before, NON_PII_CUES),
        before.rlike(r"""[="']\z"""),
        before.rlike(r"[0-9][ .:-]?\z"),
        after.rlike(r"\A[ .:-]?[0-9]"),
        before.rlike(r"[a-z_]\z") | after.rlike(r"\A[a-z_@]"),
        after.rlike(rf"\A ?(?:{UNITS})(?!\p{{L}})"),
    ]
    return F.array(
        *[feature.cast("double") for feature in format_features + context_features]
    )


def _contains_cue(context: Column, cues: str) -> Column:
    return context.rlike(rf"(?<!\p{{L}})(?:{cues})(?!\p{{L}})")


def _find_matches(text: Column, generator: CandidateGenerator) -> Column:
    """Return a struct of a generator's matched ``values`` and the ``gaps`` around them (null if nothing matched)."""

    def with_gaps(values: Column) -> Column:
        gaps = F.when(F.size(values) > 0, F.split(text, generator.pattern))
        return F.struct(
            values.alias("values"),
            gaps.alias("gaps"),
            F.lit(generator.proof is not None).alias("proven"),
        )

    return bind_once(F.regexp_extract_all(text, F.lit(generator.pattern), 0), with_gaps)


def _with_offsets(search: Column, generator: Column) -> Column:
    """Build candidates with offsets from cumulative gap and match lengths, since Spark doesn't return positions."""
    values, gaps = search["values"], search["gaps"]

    def build_candidate(end: Column, index: Column) -> Column:
        return F.struct(
            (end - F.length(values[index])).alias("start"),
            generator.alias("generator"),
            end.alias("end"),
            search["proven"].alias("proven"),
            values[index].alias("value"),
            F.right(
                F.concat_ws("", F.get(values, index - 1), gaps[index]),
                F.lit(CONTEXT_BEFORE),
            ).alias("before"),
            F.left(
                F.concat_ws("", gaps[index + 1], F.get(values, index + 1)),
                F.lit(CONTEXT_AFTER),
            ).alias("after"),
        )

    segment_lengths = F.transform(
        values, lambda value, index: F.length(gaps[index]) + F.length(value)
    )
    return F.transform(cumulative_sum(segment_lengths), build_candidate)
