"""SQL builders that generate candidate PII spans and extract their format and context features.

Each function takes and returns SQL strings. Candidates stay in an array in the same row as their
text, and the patterns neither backtrack nor recurse, so runtime is near linear in the text length.
"""

from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class CandidateGenerator(NamedTuple):
    """A regex for one kind of PII. Valid matches of a ``base`` pattern are always selected."""

    kind: str
    pattern: str
    base: bool = False


_LOCAL_PART_PATTERN = r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++"
_DOMAIN_LABEL_PATTERN = r"[\p{L}\p{N}-]++"

GENERATORS = (
    CandidateGenerator(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        base=True,
    ),
    CandidateGenerator("ip", r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}", base=True),
    CandidateGenerator("card", r"[0-9](?:[ -]?[0-9])++", base=True),
    CandidateGenerator("phone", r"\+[0-9][ ().0-9-]+[0-9]", base=True),
    # Broader patterns: obfuscated and accented e-mail addresses, defanged IPs, IPv6 addresses, and
    # conventionally grouped numbers, which match even when adjacent to another number.
    CandidateGenerator(
        "email",
        rf"(?i){_LOCAL_PART_PATTERN} ?(?:@|[\[(]at[\])]) ?{_DOMAIN_LABEL_PATTERN}(?:(?:\.| ?[\[(]dot[\])] ?){_DOMAIN_LABEL_PATTERN})++",
    ),
    CandidateGenerator(
        "email",
        rf"(?i){_LOCAL_PART_PATTERN} at {_DOMAIN_LABEL_PATTERN}(?: dot {_DOMAIN_LABEL_PATTERN})++",
    ),
    CandidateGenerator(
        "ip", r"(?<![0-9])[0-9]{1,3}(?:(?:\.|\[\.\])[0-9]{1,3}){3}(?![0-9])"
    ),
    CandidateGenerator(
        "ip", r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4}(?![\w:])"
    ),
    CandidateGenerator(
        "card",
        r"(?<![0-9-])[0-9]{4}"
        r"(?:[0-9]{9,15}|(?:[ .-][0-9]{4}){3}|[ .-][0-9]{6}[ .-][0-9]{5})(?![0-9])",
    ),
    CandidateGenerator(
        "phone",
        r"(?<![\w+(])(?:\+[0-9]{1,3}[ .-]?)?(?:\([0-9]{1,4}\)[ .-]?)?"
        r"(?:[0-9]{1,5}(?:[ ./-][0-9]{2,8}(?![0-9])){1,4}|[0-9]{9,12}(?![0-9]))",
    ),
)

# Every candidate contains a match of this pattern, so one scan rules out most texts.
_PREFILTER_PATTERN = r"(?i)[0-9@:\[(]| dot "

# Preceding keywords that suggest a span's kind, in English, French, German and Spanish.
POSITIVE_KEYWORDS = {
    "email": ("email", "e-mail", "mail", "contact", "courriel", "correo"),
    "ip": ("ip", "ipv6", "host", "server", "client", "serveur", "servidor"),
    "card": ("card", "visa", "mastercard", "amex", "carte", "kreditkarte", "tarjeta"),
    "phone": (
        "phone",
        "tel",
        "call",
        "mobile",
        "fax",
        "téléphone",
        "telefon",
        "teléfono",
    ),
}

# Keywords that typically precede non-PII numbers.
NEGATIVE_KEYWORDS = (
    "order",
    "invoice",
    "serial",
    "ref",
    "isbn",
    "version",
    "build",
    "total",
    "date",
    "commande",
    "facture",
    "bestellung",
    "rechnung",
    "pedido",
    "factura",
)

_CONTEXT_CHARACTERS = 32


def let_sql(name: str, value: str, body: str) -> str:
    """Build SQL for ``body`` with ``name`` bound to ``value``, which is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan_sql(values: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan of an array in log n passes.

    ``combine_template`` is a SQL expression with a ``{}`` placeholder for each of its two operands.
    """
    combined = combine_template.format("x", "so_far[at - shiftleft(1, pass)]")
    return let_sql(
        "items",
        values,
        "aggregate(sequence(0, int(log2(size(items) + 1))), items, (so_far, pass) -> "
        f"transform(so_far, (x, at) -> if(at < shiftleft(1, pass), x, {combined})))",
    )


def passes_luhn_sql(digits: str) -> str:
    doubled = "array(0, 2, 4, 6, 8, 1, 3, 5, 7, 9)[int(d)]"
    terms = f"transform(split(reverse({digits}), ''), (d, at) -> if(at % 2 = 0, int(d), {doubled}))"
    return f"aggregate({terms}, 0, (total, term) -> total + term) % 10 = 0"


def extract_digits_sql(value: str) -> str:
    return f"regexp_replace({value}, '[^0-9]', '')"


def candidates_sql(text: str) -> str:
    """Build SQL for an array of each generator's leftmost, non-overlapping matches.

    The fields are ``kind``, ``generator``, ``start`` and ``end`` (in code points), ``value``, the
    context ``before`` and ``after`` it, ``valid`` (passes validation for its kind) and ``base``.
    """
    match_arrays = ", ".join(
        _matches_sql(text, *indexed_generator)
        for indexed_generator in enumerate(GENERATORS)
    )
    return f"if({text} RLIKE r'{_PREFILTER_PATTERN}', concat({match_arrays}), array())"


def features(candidate: str) -> dict[str, str]:
    """Return SQL expressions for a candidate's integer features, keyed by feature name."""
    value, before, after = (
        f"{candidate}.{field}" for field in ("value", "before", "after")
    )
    group_lengths = (
        f"transform(regexp_extract_all({value}, '[0-9]+', 0), g -> length(g))"
    )
    keyword_cases = (
        f"WHEN '{kind}' THEN {_has_trailing_keyword_sql(before, keywords)}"
        for kind, keywords in POSITIVE_KEYWORDS.items()
    )
    count_patterns = {
        "digits": "[0-9]",
        "letters": r"\p{L}",
        "groups": "[0-9]+",
        "dots": r"\.",
        "colons": ":",
        "dashes": "-",
        "spaces": " ",
        "brackets": r"[\[(]",
    }
    feature_exprs = {
        **{f"is_{kind}": f"{candidate}.kind = '{kind}'" for kind in KINDS},
        "generator": f"{candidate}.generator",
        "valid": f"{candidate}.valid",
        "length": f"length({value})",
        **{
            f"n_{name}": f"regexp_count({value}, r'{pattern}')"
            for name, pattern in count_patterns.items()
        },
        "first_group": f"try_element_at({group_lengths}, 1)",
        "last_group": f"try_element_at({group_lengths}, -1)",
        "longest_group": f"array_max({group_lengths})",
        "has_plus": f"startswith({value}, '+')",
        "has_zero": f"startswith({value}, '0')",
        "has_gap": f"contains({value}, '::')",
        "cued": f"CASE {candidate}.kind {' '.join(keyword_cases)} END",
        "counter_cued": _has_trailing_keyword_sql(before, NEGATIVE_KEYWORDS),
        "glued": rf"{before} RLIKE r'\w[.-]?\z' OR {after} RLIKE r'^[.-]?\w'",
    }
    return {name: f"coalesce(int({sql}), 0)" for name, sql in feature_exprs.items()}


def _has_trailing_keyword_sql(text: str, keywords: tuple[str, ...]) -> str:
    """Build SQL that checks whether any keyword is among the last three words of ``text``."""
    return (
        rf"{text} RLIKE r'(?iU)\b(?:{'|'.join(keywords)})(?:\W+\p{{L}}+){{0,2}}\W*\z'"
    )


def _is_valid_sql(kind: str, value: str) -> str:
    digits = extract_digits_sql(value)
    return {
        "email": "true",
        "ip": f"forall(regexp_extract_all({value}, '[0-9]+', 0), part -> double(part) <= 255)",
        "card": f"if(length({digits}) BETWEEN 14 AND 19, {passes_luhn_sql(digits)}, false)",
        "phone": f"length({digits}) BETWEEN 10 AND 15",
    }[kind]


def _matches_sql(text: str, generator_index: int, generator: CandidateGenerator) -> str:
    """Build SQL for one generator's matches. Offsets are prefix sums of match and gap lengths."""
    kind, pattern, base = generator
    candidate_struct = (
        f"named_struct('kind', '{kind}', 'generator', {generator_index}, "
        "'start', ends[i] - length(hit), 'end', ends[i], 'value', hit, "
        f"'before', substring(gaps[i], -{_CONTEXT_CHARACTERS}), "
        f"'after', substring(gaps[i + 1], 1, {_CONTEXT_CHARACTERS}), "
        f"'valid', sound, 'base', sound AND {base})"
    )
    candidates = f"transform(hits, (hit, i) -> {let_sql('sound', _is_valid_sql(kind, 'hit'), candidate_struct)})"
    ends = prefix_scan_sql(
        "transform(hits, (hit, i) -> length(gaps[i]) + length(hit))", "{} + {}"
    )
    with_offsets = let_sql(
        "gaps", f"split({text}, r'{pattern}')", let_sql("ends", ends, candidates)
    )
    matches = f"regexp_extract_all({text}, r'{pattern}', 0)"
    return let_sql("hits", matches, f"if(size(hits) > 0, {with_offsets}, array())")
