"""Candidate span generation and feature extraction for PII detection, implemented entirely in SQL.

The patterns avoid recursion and rescanning in Java's regex engine: repeated groups are possessive, and a match
cannot start in the middle of the run of characters that it would consume.
"""

from dataclasses import dataclass

from starforge.llm.expressions import let, quoted, running

PII_KINDS = ("email", "ip", "card", "phone", "iban", "ssn", "secret")
CONTEXT_CHARS = 40

_DIGITS = "regexp_replace(value, '[^0-9]+', '')"
# Luhn checksum: double every second digit from the right and replace it with the sum of the resulting digits.
_LUHN = """aggregate(sequence(1, length(digits)), 0, (total, place) -> total + int(
    IF(place % 2 = 1, substr(digits, -place, 1), translate(substr(digits, -place, 1), '123456789', '246813579'))
)) % 10 = 0"""
_IS_CARD = let(
    {"digits": _DIGITS},
    f"IF(length(digits) >= 13 AND length(digits) <= 19, {_LUHN}, false)",
)
_IS_PHONE = let({"digits": _DIGITS}, "length(digits) >= 9 AND length(digits) <= 15")
_IS_IPV4 = "forall(split(value, '[.]'), part -> double(part) <= 255)"

_AT = r"(?: ?[\[({]at[\])}] ?| at | @ )"
_DOT = r"(?: ?[\[({]dot[\])}] ?| dot |\.)"


@dataclass(frozen=True)
class CandidateGenerator:
    """A regex that generates candidate spans for one PII kind.

    Matches that satisfy the SQL predicate `certain` are treated as PII regardless of the model score. `hint` is a
    cheap prefilter pattern that every match contains; texts that do not match it are skipped.
    """

    kind: str
    pattern: str
    certain: str = "false"
    hint: str = "[0-9]"


CANDIDATE_GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        "true",
        hint="@",
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", _IS_IPV4),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", _IS_CARD),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", _IS_PHONE),
    CandidateGenerator(
        "email",
        rf"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]++{_AT}[a-z0-9-]++(?:{_DOT}[a-z0-9-]++)++",
        hint=rf"(?i)(?:at[\])}} ]|@) ?[a-z0-9-]++{_DOT}[a-z0-9-]",
    ),
    CandidateGenerator(
        "ip", r"(?i)(?<![\w:])(?:[0-9a-f]{0,4}:){2,7}[0-9a-f]{1,4}(?![\w:])", hint=":"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9])(?:[0-9]{13,19}|[0-9]{4}([ .-])(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5}))\b",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{2,4}\) ?|[0-9]{2,4}[ ./-]?)[0-9]{3,4}[ .-]?[0-9]{4}\b",
    ),
    CandidateGenerator(
        "iban", r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[0-9]{1,3})?\b"
    ),
    CandidateGenerator("ssn", r"\b[0-9]{3}([ -]?)[0-9]{2}\1[0-9]{4}\b"),
    CandidateGenerator("secret", r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])[\w-]{16,}+"),
)

# Context keywords that indicate the type of the following value, in English, German, French and Spanish.
CUES = {
    "contact": "e-?mail|mail|contact|write|reach|kontakt|courriel|correo",
    "telephone": "tel|phone|call|mobile|fax|cell|telefon|téléphone|teléfono|handy|portable|móvil",
    "payment": "card|visa|mastercard|amex|iban|account|karte|konto|carte|compte|tarjeta|cuenta",
    "identity": "ssn|social security|taxpayer",
    "credential": "token|key|secret|password|passwd|bearer|passwort|clé|clave|contraseña",
    "reference": "order|invoice|tracking|isbn|sku|serial|ref|id|timestamp|rechnung|commande|pedido",
    "checksum": "commit|sha1|sha256|md5|hash|checksum|revision|etag",
}
# Allow one short word between a cue and the span, as in "card number: ".
_AFTER_CUE = r"(?:\W{1,4}\p{L}{1,6})?\W{1,6}$"

# Regexes keyed by feature name. They are counted within the span, or matched against the span or its context.
_COUNT_PATTERNS = {
    "digits": "[0-9]",
    "letters": "[A-Za-z]",
    "capitals": "[A-Z]",
    "digit_runs": "[0-9]+",
    "spaces": " ",
    "dashes": "-",
    "dots": r"\.",
    "colons": ":",
}
_FORMAT_PATTERNS = {
    "international": r"^\+",
    "area_code": r"\([0-9]+\)",
    "hexadecimal": "^[0-9a-fA-F-]++$",
    "date": r"^(?:19|20)[0-9]{2}[ ./-](?:[01][0-9][./-][0-3][0-9]|(?:19|20)[0-9]{2}\b)",
    "key_prefix": "^(?:AKIA|sk[-_]|pk_|gh[pousr]_|xox[abp]-|AIza)",
    "spelled_out": r"(?i)[\[({](?:at|dot)[\])}]| dot | @ ",
    "abbreviated": "::",
}
_LEFT_CONTEXT_PATTERNS = {
    **{
        f"{name}_cue": rf"(?iu)(?<!\p{{L}})(?:{words}){_AFTER_CUE}"
        for name, words in CUES.items()
    },
    "continues_left": r"(?:[\w+(]|[0-9)][.,:/-]|[0-9]\) |\+[0-9]{1,3} |\b[0-9]{2,4} )$",
    "amount": r"[$€£] ?$",
}
_RIGHT_CONTEXT_PATTERNS = {
    "continues_right": r"^(?:[\w@]|[).,:/-]{1,2}[0-9]| [0-9]{2,4}\b(?!\.[0-9]))",
}

FEATURES = {
    **{f"is_{kind}": f"span.kind = '{kind}'" for kind in PII_KINDS},
    "length": "length(span.value)",
    "first_run": "length(regexp_extract(span.value, '[0-9]+', 0))",
    "luhn": let({"value": "span.value"}, _IS_CARD),
    **{
        name: f"size(regexp_extract_all(span.value, {quoted(pattern)}, 0))"
        for name, pattern in _COUNT_PATTERNS.items()
    },
    **{
        name: f"span.value RLIKE {quoted(pattern)}"
        for name, pattern in _FORMAT_PATTERNS.items()
    },
    **{
        name: f"span.before RLIKE {quoted(pattern)}"
        for name, pattern in _LEFT_CONTEXT_PATTERNS.items()
    },
    **{
        name: f"span.after RLIKE {quoted(pattern)}"
        for name, pattern in _RIGHT_CONTEXT_PATTERNS.items()
    },
}
# SQL for the feature array of a candidate named `span`.
FEATURE_ARRAY = (
    f"array({', '.join(f'double({feature})' for feature in FEATURES.values())})"
)


def candidate_spans_sql(text_sql: str) -> str:
    """Build SQL that extracts all candidate spans from a text. Spans from different generators may overlap.

    Each span has a `kind`, code point offsets `start` and `stop` (exclusive), a `certain` flag, the matched `value`,
    and the context `before` and `after` it, truncated at the same generator's adjacent matches.
    """
    by_hint: dict[str, list[str]] = {}
    for generator in CANDIDATE_GENERATORS:
        by_hint.setdefault(generator.hint, []).append(
            _generator_spans_sql(generator, text_sql)
        )
    scans = (
        f"IF({text_sql} RLIKE {quoted(hint)}, concat({', '.join(exprs)}), array())"
        for hint, exprs in by_hint.items()
    )
    return f"concat({', '.join(scans)})"


def _generator_spans_sql(generator: CandidateGenerator, text_sql: str) -> str:
    # Spark does not return match offsets, so derive them from the lengths of the matches and the gaps between them.
    pattern = quoted(generator.pattern)
    spans = let(
        {
            "gaps": f"split({text_sql}, {pattern})",
            "stops": running(
                "transform(matches, (value, number) -> length(gaps[number]) + length(value))"
            ),
        },
        f"""transform(matches, (value, number) -> named_struct(
            'kind', '{generator.kind}',
            'start', stops[number] - length(value),
            'stop', stops[number],
            'certain', {generator.certain},
            'value', value,
            'before', substring(gaps[number], greatest(length(gaps[number]) - {CONTEXT_CHARS}, 0) + 1),
            'after', substring(gaps[number + 1], 1, {CONTEXT_CHARS})))""",
    )
    return let(
        {"matches": f"regexp_extract_all({text_sql}, {pattern}, 0)"},
        f"IF(size(matches) = 0, array(), {spans})",
    )
