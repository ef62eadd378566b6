"""Synthetic labelled sentences for training the PII detector when no annotated corpus is available.

All values are randomly generated from templates, so none is taken from a real person. The sentences also include
hard negatives that resemble PII: order numbers, dates, amounts, times and checksums.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import DataFrame, SparkSession

from starforge.llm.expressions import quoted

# Each placeholder in a template is replaced with a random character from its alphabet.
PLACEHOLDERS = {
    "#": digits,
    "?": ascii_lowercase,
    "^": ascii_uppercase,
    "~": digits + "abcdef",
    "*": digits + ascii_letters,
}

_CARDS = [
    "#" * 16,
    "#" * 16,
    "#" * 15,
    "#### #### #### ####",
    "####-####-####-####",
    "#### ###### #####",
]
_PHONES = [
    "+# (###) ###-####",
    "+## ## #### ####",
    "(###) ###-####",
    "###-###-####",
    "###.###.####",
    "0## #### ####",
]
_NUMBERS = ["#" * 9, "#" * 10, "0" + "#" * 10, "### ### ####"]
_IPV6_ADDRESSES = [
    ":".join(["~~~~"] * 8),
    "2###:~~~:~~~~::~~~~:~~~",
    "2###:~~~::#",
    "fe80::~~~~:~~~~",
]
_AMOUNTS = [
    "##",
    "####",
    "### ### ###",
    "#,###,###.##",
    "0." + "#" * 16,
    "#.##########",
    *_NUMBERS[:2],
]
_LABELS = [
    "##.#.####.####",
    "?????-????-20##-??????",
    "????_?????_###_????",
    "# ## ## ## ### ## ###",
]
_HASHES = [
    "~" * 32,
    "~" * 40,
    "~" * 40,
    "~" * 64,
    "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
]
_REFERENCES = [
    "order ",
    "Order no. ",
    "invoice ",
    "tracking number: ",
    "SKU ",
    "serial ",
    "ref: ",
    "id=",
    "Rechnung ",
]

# Each entry is (PII kind or None for a negative example, cues that may precede the value, value templates).
SCENARIOS = (
    (
        "email",
        ["", "", "mail ", "Contact: ", "write to "],
        [
            "????.?? [at] ????? [dot] com",
            "?????(at)??????(dot)org",
            "????## at ????? dot net",
            "?????? @ ????.??",
        ],
    ),
    (
        "email",
        ["mail ", "Contact: ", "email me: "],
        ["????? at ??????.com", "????.????? at ????.??"],
    ),
    (
        None,
        [""],
        [
            "????? at ??????.com",
            "???? at www.?????.org",
            "?????? at #.##",
            "???? at ???.??????",
        ],
    ),
    ("ip", ["", "from ", "host "], _IPV6_ADDRESSES),
    (
        None,
        ["", "at "],
        ["##:##:##", "#:##:##", "##:##:##:##", "#:#:#", "a::b", "add::face"],
    ),
    (
        "card",
        ["", "", "", "card ", "Visa: ", "card number ", "Karte ", "tarjeta "],
        _CARDS,
    ),
    ("card", ["", "##.###.##.### ", "carte "], _CARDS),
    (
        "phone",
        ["", "", "", "##.###.##.### ", "call ", "Tel.: ", "phone number ", "fax "],
        _PHONES,
    ),
    (
        "phone",
        ["call ", "Tel.: ", "phone number ", "Telefon ", "mobile: "],
        _NUMBERS[1:],
    ),
    (
        "iban",
        ["", "IBAN: ", "Konto "],
        ["^^## #### #### #### #### ##", "^^##^^^^" + "#" * 14, "^^" + "#" * 20],
    ),
    ("ssn", ["", "SSN: "], ["###-##-####"]),
    ("ssn", ["SSN ", "social security number "], ["#" * 9, "### ## ####"]),
    (
        "secret",
        [
            'token = "',
            "api_key: ",
            "password=",
            "Bearer ",
            "secret is ",
            'TOKEN!! =!! "',
            "Passwort: ",
        ],
        [*_HASHES, "#" + "*" * 19, "#" + "*" * 31, "#" + "*" * 47],
    ),
    (
        "secret",
        ["", "key "],
        [
            "AKIA#" + "^" * 15,
            "sk-#" + "*" * 39,
            "ghp_#" + "*" * 35,
            "xoxb-####-" + "*" * 24,
        ],
    ),
    (None, ["", "", "commit ", "sha256: ", "md5 ", "checksum = ", "id="], _HASHES),
    (
        None,
        _REFERENCES,
        [*_CARDS[:3], *_NUMBERS, "###-#######-#######", "^^######^^######"],
    ),
    (
        None,
        ["", "ISBN ", "timestamp "],
        ["978##########", "978-#-###-#####-#", "1" + "#" * 9, "1" + "#" * 12],
    ),
    (
        None,
        ["", "on ", "in "],
        [
            "20##-0#-1#",
            "20##-1#-2# ##:##",
            "19## 19## 20## 20##",
            "19##-20##",
            "##.##.20##",
        ],
    ),
    (None, ["", "$", "€ "], _AMOUNTS),
    (None, ["", "version "], _LABELS),
)

_PREFIXES = [
    "",
    "^???? ",
    "^?? ????? ?? ",
    "????.\n^? ",
    "???, ?????? ",
    "????? | ",
    "^^^!! ",
    "?????&&& ",
]
_SUFFIXES = [
    *("", ".", " ???? ??", ", ?? ?????", ". ^????", "\n^??"),
    *('" ????', " | ???", "!! ^^", "%%% ??", " ##.###.#.##"),
]


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int, seed: int = 0
) -> DataFrame:
    """Generate `num_rows` rows of `text` and `spans`, where each span has a `kind`, `start` and `stop`."""

    def random_choice(choices: str, salt: str) -> str:
        return f"{choices}[int(pmod(xxhash64({seed}, id, {salt}), size({choices})))]"

    def fill_template(template: str, salt: int) -> str:
        when_clauses = " ".join(
            f"WHEN {quoted(symbol)} THEN {random_choice(_sql_array(list(alphabet)), f'{salt}, place')}"
            for symbol, alphabet in PLACEHOLDERS.items()
        )
        chars = f"transform(split({template}, ''), (symbol, place) -> CASE symbol {when_clauses} ELSE symbol END)"
        return f"array_join({chars}, '')"

    scenarios = ", ".join(
        f"struct({quoted(kind) if kind else 'NULL'} AS kind, {_sql_array(cues)} AS cues, {_sql_array(formats)} AS formats)"
        for kind, cues, formats in SCENARIOS
    )
    assigned = spark.range(num_rows, numPartitions=4).selectExpr(
        "id", f"array({scenarios})[id % {len(SCENARIOS)}] AS of"
    )
    parts = assigned.selectExpr(
        "of.kind",
        fill_template(
            f"concat({random_choice(_sql_array(_PREFIXES), '1')}, {random_choice('of.cues', '2')})",
            3,
        )
        + " AS before",
        fill_template(random_choice("of.formats", "4"), 5) + " AS value",
        fill_template(random_choice(_sql_array(_SUFFIXES), "6"), 7) + " AS after",
    )
    span = "named_struct('kind', kind, 'start', length(before), 'stop', length(before) + length(value))"
    spans = f"IF(kind IS NULL, array(), array({span}))"
    return parts.selectExpr("concat(before, value, after) AS text", f"{spans} AS spans")


def _sql_array(values: list[str]) -> str:
    return f"array({', '.join(map(quoted, values))})"
