"""PII candidate detectors and labeling functions, defined as Spark SQL expressions.

A labeler reads a candidate's ``kind`` and ``value``, the value's ``digits`` and lowercase
``words``, and the preceding text in ``before``. It votes 1 for PII, -1 against, or 0 to abstain.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# Common given names and surnames in English, German, French and Spanish.
PERSON_NAMES = """
    alice ana andreas anna anne antonio barbara carlos carmen charles claire daniel david elena
    elizabeth emily emma françois hans isabel james jane javier jean jennifer john jorge josé joseph
    juan julia jürgen karen klaus laura linda lucía luis manuel maría maria marie mary michael
    michel miguel monika nicolas olivia pablo patricia paul pedro peter petra philippe pierre
    richard robert sabine sarah sophie stefan susan thomas ursula william wolfgang
    anderson becker bernard davis dubois dupont durand fernández fischer garcía garcia gonzález
    hoffmann jackson johnson jones lefebvre leroy lópez martin martínez meyer miller moreau müller
    pérez rodríguez sánchez schmidt schneider smith taylor thompson wagner weber williams wilson
"""
# Words indicating that a capitalised phrase names a thing or place rather than a person.
NON_PERSON_WORDS = """
    agreement airport association avenue bank church college company corporation county department
    foundation general hospital hotel inc institute library license museum park public road saint
    san school street the university version
"""
STREET_WORDS = (
    "ave avenue blvd boulevard court drive lane place rd road square st street way"
)
TITLES = "Dear|Dr|Frau|Herr|Madame|Miss|Mme|Monsieur|Mr|Mrs|Ms|Prof|Señor|Señora|Sr|Sra"
# Prefixes of payment card numbers and widely used access keys.
ISSUER_PREFIXES = "34 37 4 51 52 53 54 55 6011 65"
KEY_PREFIXES = "AIza AKIA ghp_ glpat- sk_live_ xoxb- xoxp-"

_YEAR = "[12][0-9]{3}"
_LUHN = """aggregate(
    transform(split(reverse(digits), ''), (digit, place) -> int(digit) * (1 + place % 2)),
    0, (total, term) -> total + term - if(term > 9, 9, 0)) % 10 = 0"""
_MOD_97 = """aggregate(
    split(replace(substr(value, 5) || left(value, 4), ' '), ''), 0,
    (rest, sign) -> (rest * if(sign > '9', 100, 10) + int(conv(sign, 36, 10))) % 97) = 1"""


@dataclass(frozen=True)
class PatternDetector:
    """A regex detector for PII candidates, applied to texts that pass the cheap ``needs`` filter.

    A match that satisfies ``certain`` is PII of type ``kind``, regardless of the votes. Any other
    match that satisfies ``doubtful`` is passed to the labelers, as ``doubtful_kind`` if set.
    """

    kind: str
    pattern: str
    needs: str = "has_digit"
    certain: str = "false"
    doubtful: str = "true"
    doubtful_kind: str | None = None


# Patterns use possessive quantifiers and anchored starts wherever that preserves the matches,
# to avoid quadratic backtracking and stack overflows.
DETECTORS = (
    PatternDetector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        needs="contains(text, '@')",
        certain="true",
    ),
    PatternDetector(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        certain="forall(split(value, '[.]'), part -> coalesce(try_cast(part AS int), 256) <= 255)",
        doubtful="false",
    ),
    PatternDetector(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        certain=f"if(length(digits) BETWEEN 14 AND 19, {_LUHN}, false)",
        doubtful="length(digits) BETWEEN 8 AND 19",
        doubtful_kind="account",
    ),
    PatternDetector(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        needs="contains(text, '+')",
        certain="length(digits) BETWEEN 10 AND 15",
        doubtful="length(digits) BETWEEN 7 AND 9",
        doubtful_kind="local_phone",
    ),
    PatternDetector(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b"
    ),
    PatternDetector("national_id", r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])"),
    PatternDetector(
        "local_phone",
        r"(?:\([0-9]{3}\) ?|(?<![0-9])[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    ),
    PatternDetector(
        "birth_date",
        rf"(?<![0-9])(?:{_YEAR}-[01][0-9]-[0-3][0-9]|[0-3]?[0-9][./][0-3]?[0-9][./]{_YEAR})\b",
    ),
    PatternDetector(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{20,}+",
        doubtful="digits != '' AND value RLIKE '[A-Za-z]'",
    ),
    PatternDetector("address", r"(?<![0-9.-])[0-9]{1,5}(?: \p{Lu}\p{Ll}++){2,4}"),
    PatternDetector(
        "person",
        rf"\p{{Lu}}(?<!\p{{L}}.)\p{{Ll}}++(?<!{TITLES})(?: \p{{Lu}}\p{{Ll}}++){{1,3}}",
        needs="true",
    ),
)
# In order of precedence for spans that start at the same offset.
PII_TYPES = (*(detector.kind for detector in DETECTORS), "account")

# Keywords that indicate each PII type when they appear shortly before a candidate.
_CONTEXT_KEYWORDS = {
    "email": "contact|correo|courriel|e-?mail|write to",
    "ip": "address|client|host|ip|login",
    "card": "amex|card|carte|karte|mastercard|tarjeta|visa",
    "account": "account|acct|card|carte|compte|cuenta|karte|konto|passport|tarjeta",
    "phone": "call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    "local_phone": "call|fax|mobile|phone|tel|telefon|teléfono|téléphone",
    "iban": "account|bank|iban|konto|transfer",
    "national_id": "social security|ssn|tax id",
    "birth_date": "birth|birthday|born|dob|geboren|nacid[ao]|née?",
    "secret": "bearer|key|password|secret|token",
    "address": "address|lives at|resides at|ship to",
    "person": f"{TITLES.lower()}|name is|patient|regards|signed|sincerely",
}
_NEGATIVE_CONTEXT_KEYWORDS = (
    "build|checksum|commit|invoice|isbn|order|part|serial|sha1|sha256|sku|version"
)


def _case_by_kind(vote_exprs: Mapping[str, str]) -> str:
    when_clauses = " ".join(
        f"WHEN '{kind}' THEN {expr}" for kind, expr in vote_exprs.items()
    )
    return f"CASE kind {when_clauses} ELSE 0 END"


def _to_sql_array(words: str) -> str:
    return f"split('{' '.join(words.split())}', ' ')"


def _starts_with(prefixes: str) -> str:
    return (
        f"int(exists({_to_sql_array(prefixes)}, prefix -> startswith(value, prefix)))"
    )


def _preceded_by(keywords: str, max_gap: int) -> str:
    return rf"int(before RLIKE r'(?s)(?<!\p{{L}})(?:{keywords})(?!\p{{L}}).{{0,{max_gap}}}\z')"


_MATCHES_CARD_FORMAT = "int(value RLIKE '^[0-9]{4}(?:[ -]?[0-9]{4}){3}$')"

LABELERS = {
    "regex_shape": _case_by_kind(
        {
            "card": _MATCHES_CARD_FORMAT,
            "account": _MATCHES_CARD_FORMAT,
            "national_id": "if(value RLIKE '^(?:000|666|9)|-00-|-0000', -1, 1)",
            "local_phone": "if(digits RLIKE '^[2-9]..[2-9].{6}$', 1, 0)",
        }
    ),
    "regex_checksum": _case_by_kind(
        {
            "card": "1",
            "account": f"if(length(digits) < 13, 0, if({_LUHN}, 1, -1))",
            "iban": f"if({_MOD_97}, 1, -1)",
        }
    ),
    "regex_placeholder": r"""-int(
        left(digits, 8) RLIKE r'^(?:(.)\1{7}|01234567|12345678)$'
        OR kind = 'person' AND size(array_distinct(words)) < size(words))""",
    "gazetteer_known": _case_by_kind(
        {
            "card": _starts_with(ISSUER_PREFIXES),
            "account": f"if(length(digits) < 13, 0, {_starts_with(ISSUER_PREFIXES)})",
            "secret": _starts_with(KEY_PREFIXES),
            "address": f"int(arrays_overlap(words, {_to_sql_array(STREET_WORDS)}))",
            "person": f"int(arrays_overlap(words, {_to_sql_array(PERSON_NAMES)}))",
        }
    ),
    "gazetteer_thing": _case_by_kind(
        {"person": f"-int(arrays_overlap(words, {_to_sql_array(NON_PERSON_WORDS)}))"}
    ),
    "context_cue": _case_by_kind(
        {
            kind: _preceded_by(keywords, 3 if kind == "person" else 16)
            for kind, keywords in _CONTEXT_KEYWORDS.items()
        }
    ),
    "context_counter_cue": "-" + _preceded_by(_NEGATIVE_CONTEXT_KEYWORDS, 10),
}

# Additional features for the span classifier.
SPAN_FEATURES = {
    "starts_sentence": r"int(before RLIKE r'(?:^|[.!?\n]) *\z')",
    "follows_separator": r"""int(before RLIKE r'[:=#"] *\z')""",
    "is_grouped": "int(value RLIKE '[ .-]')",
    "is_long": "int(length(value) > 20)",
}
