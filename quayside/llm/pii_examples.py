"""Generate labelled training examples for the PII model from an unannotated corpus.

Synthetic PII and hard negatives are injected into corpus passages, so every span has a ground-truth
label and the model sees the corpus's own vocabulary as neutral context.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, pmod, regexp_replace, split, substring

from quayside.llm.pii_candidates import (
    NEGATIVE_KEYWORDS,
    POSITIVE_KEYWORDS,
    extract_digits_sql,
    passes_luhn_sql,
)
from quayside.llm.staging import bounded_sample

# Template placeholders: '#' is a digit, '%' a letter, '^' a hex digit and '~' the Luhn check digit.
# These templates are PII regardless of context.
_UNAMBIGUOUS_TEMPLATES = {
    "email": (
        "%%%%.%%%%%##@%%%%%.com",
        "%%é%%@%%%%%%.fr",
        "%%%%% @ %%%%.org",
        "%%%%(at)%%%%.de",
        "%%%%%% [at] %%%% [dot] org",
        "%%%%% at %%%%% dot com",
    ),
    "ip": (
        "1##.##.1##.##",
        "##[.]1##[.]#[.]1##",
        "1##.##.#[.]##",
        "2^^^:^^^::^^",
        "fe80::^^^:^^^^:^^^^",
        "2^^^:^^^^:^^^^:^^^:^^^^:^^:^^^^:^^^^",
    ),
    "card": (
        "4##############~",
        "5### #### #### ###~",
        "4###-####-####-###~",
        "4###.####.####.###~",
        "3### ###### ####~",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## # ## ## ## ##",
        "+## ### #######",
        "+###########",
        "(###) ###-####",
        "(0##) #### ####",
        "0# ## ## ## ##",
    ),
}

# These templates are PII only when preceded by a positive keyword.
_AMBIGUOUS_TEMPLATES = {
    "card": ("################", "#### #### #### ####", "#############"),
    "phone": (
        "###-###-####",
        "###.###.####",
        "##########",
        "0### #######",
        "### ### ###",
        "###-####",
    ),
}

# Hard negatives: dates, times, versions, amounts, ISBNs, code and MAC addresses.
_NON_PII_TEMPLATES = (
    "20##-0#-1#",
    "1#/0#/19##",
    "1#.0#.20##",
    "19##-20##",
    "1#:2#:3#",
    "#.##",
    "#.##.##",
    "##.##",
    "#.#.9##.####",
    "3##.##.4##.#",
    "## ### ###",
    "+# ###.##",
    "+##.#",
    "978-#-##-######-#",
    "%%% @ #.##",
    "^^^::^^",
    "^^:^^:^^:^^:^^:^^",
    "%%##########%%",
    "%###############%",
    "####",
    "##",
)


def generate_synthetic_examples(
    docs: DataFrame, size: int = 3000, n_passages: int = 200, passage_length: int = 60
) -> DataFrame:
    """Generate ``size`` rows of ``text`` and ``truth``, a list of (``kind``, ``start``, ``end``).

    An empty corpus produces examples without surrounding context.

    Args:
        n_passages: Number of context passages to sample from across the corpus.
        passage_length: Characters per passage. The default exceeds the model's context window.
    """
    cases = [
        *(
            (template, kind, keywords)
            for kind, templates in _UNAMBIGUOUS_TEMPLATES.items()
            for template in templates
            for keywords in (("",), POSITIVE_KEYWORDS[kind])
        ),
        *(
            (template, label, keywords)
            for kind, templates in _AMBIGUOUS_TEMPLATES.items()
            for template in templates
            for label, keywords in (
                (kind, POSITIVE_KEYWORDS[kind]),
                ("", ("",)),
                ("", NEGATIVE_KEYWORDS),
            )
        ),
        *(
            (template, "", keywords)
            for template in _NON_PII_TEMPLATES
            for keywords in (("",), sum(POSITIVE_KEYWORDS.values(), ()))
        ),
    ]
    cases_sql = ", ".join(
        f"named_struct('form', '{template}', 'kind', '{kind}', 'cues', split('{' '.join(keywords)}', ' '))"
        for template, kind, keywords in cases
    )
    fill_template_sql = (
        "array_join(transform(split(form, ''), (mark, at) -> CASE mark"
        " WHEN '#' THEN string(pmod(xxhash64(id, at), 10))"
        " WHEN '%' THEN char(97 + pmod(xxhash64(id, at), 26))"
        " WHEN '^' THEN lower(hex(pmod(xxhash64(id, at), 16))) ELSE mark END), '')"
    )
    candidates_sql = (
        "transform(sequence(0, 9), last -> replace(draft, '~', string(last)))"
    )
    luhn_valid_sql = f"filter({candidates_sql}, number -> {passes_luhn_sql(extract_digits_sql('number'))})[0]"
    passages = _sample_clean_passages(docs, n_passages, passage_length)
    return (
        docs.sparkSession.range(size)
        .withColumn("passages", split(lit("@".join(passages)), "@"))
        .selectExpr("*", f"inline(array(array({cases_sql})[id % {len(cases)}]))")
        .selectExpr(
            "kind",
            f"{fill_template_sql} AS draft",
            f"{_random_choice_sql('cues', 1)} AS cue",
            f"""{_random_choice_sql("array(' ', ': ', ' no. ', ' is ')", 2)} AS link""",
            f"{_random_choice_sql('passages', 3)} AS opening",
            f"""{_random_choice_sql("array(' ', ', ', '. ')", 4)} || {_random_choice_sql("passages", 5)} AS closing""",
        )
        .selectExpr(
            "kind",
            "opening || ' ' || if(cue = '', '', cue || link) AS opening",
            f"if(contains(draft, '~'), {luhn_valid_sql}, draft) AS value",
            "closing",
        )
        .selectExpr(
            "opening || value || closing AS text",
            "filter(array(struct(kind, length(opening) AS start, length(opening || value) AS end)),"
            " span -> span.kind <> '') AS truth",
        )
    )


def _random_choice_sql(choices: str, seed: int) -> str:
    return f"{choices}[pmod(xxhash64({seed}, id), size({choices}))]"


def _sample_clean_passages(
    docs: DataFrame, n_passages: int, passage_length: int
) -> list[str]:
    """Sample short passages and strip the digits and symbols that could form real PII."""
    start = pmod(F.hash("text"), length("text")) + 1
    passages = docs.filter("text <> ''").select(
        substring("text", start, passage_length).alias("passage")
    )
    sample = bounded_sample(passages, n_passages, "passage")
    sanitized = sample.select(regexp_replace("passage", r"[^\p{L}\s.,]", ""))
    return [passage for [passage] in sanitized.collect()]
