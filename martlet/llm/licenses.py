"""License detection by Dice coefficient over word bigrams, using only Spark SQL functions and no shuffle.

A license may be a whole document, a paragraph of a file header or one sentence on a long page, so all three
kinds of passage are compared. A passage with ``n`` distinct bigrams can reach the coefficient ``t`` only
with a template that has between ``n * t / (2 - t)`` and ``n * (2 - t) / t`` bigrams; other templates are pruned.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from martlet.functions.expressions import literal, sql_literals, named_exprs
from martlet.llm.documents import (
    DOC_ID_EXPR,
    TEXT_EXPR,
    unwrap_documents,
    wrap_documents,
)
from martlet.llm.license_templates import DEFAULT_TEMPLATES, TERMS, Template

# Templates are embedded in the query plan, so their total size is capped.
MAX_TEMPLATE_CHARS = 8_000_000

_SENTENCE_BREAK = r"r'[\n.!?](?:(?<=\n)|\s)'"
# A line containing only whitespace and comment markers.
_PARAGRAPH_BREAK = r"r'\n[ \t\r#*/;%-]*+\n'"
_CATALOGUE_SCHEMA = "array<struct<license: string, strictness: int, fewest: int, most: int, bigrams: array<string>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Detect licenses and return ``doc_id, license, terms, dice, matches`` for every row.

    ``matches`` lists each distinct passage that reaches ``min_dice``, with its best template's ``license``
    and ``terms``, the ``dice`` coefficient and the ``offset`` of its first occurrence in code points. Ties between
    templates go to the stricter one, then to the license name that sorts last. Matches are sorted by strictness,
    then similarity, both descending, and the top-level ``license``, ``terms`` and ``dice`` come from the first.

    Matching ignores case, punctuation, comment markers, line wrapping, "licence"/"license" spelling and dated
    copyright statements. A null, empty or unmatched text has no matches and null ``license``, ``terms`` and ``dice``.
    Texts are never truncated. Rows are processed independently, so null ids and duplicate rows are preserved.
    Other columns are ignored, and empty input returns no rows.
    """
    scanned = docs.select(
        *named_exprs(
            doc_id=DOC_ID_EXPR,
            matches=_matches_sql(docs.sparkSession, templates, min_dice),
        )
    )
    top_match_cols = named_exprs(
        **{field: f"get(matches, 0).{field}" for field in ("license", "terms", "dice")}
    )
    return scanned.select("doc_id", *top_match_cols, "matches")


def drop_restricted(
    docs: DataFrame,
    allowed: Sequence[str],
    templates: Sequence[Template] = DEFAULT_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Drop rows in which ``scan_licenses`` finds terms outside ``allowed``, preserving all columns."""
    scanned = wrap_documents(
        docs, matches=_matches_sql(docs.sparkSession, templates, min_dice)
    )
    return unwrap_documents(
        scanned.filter(
            f"size(array_except(matches.terms, array({sql_literals(allowed)}))) = 0"
        )
    )


def _matches_sql(
    spark: SparkSession, templates: Sequence[Template], min_dice: float
) -> str:
    """Build SQL for the license matches in ``text``, sorted strictest first."""
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    threshold = Fraction(str(min_dice))
    min_size_ratio = threshold / (2 - threshold)
    catalogue = _build_catalogue(spark, templates, min_size_ratio)
    passages = f"array_distinct(split(whole, {_SENTENCE_BREAK}) || split(whole, {_PARAGRAPH_BREAK}) || array(whole))"
    keywords = sorted(
        {word for template in catalogue for word in _select_keywords(template)}
    )
    passages = (
        f"filter({passages}, passage -> {_contains_keyword_sql('passage', keywords)})"
    )
    passages = f"if({_contains_keyword_sql('whole', keywords)}, {passages}, array())"
    best_match = _let_sql(
        "bigrams", _bigrams_sql("passage"), _best_template_sql(catalogue)
    )
    matches = f"filter(transform({passages}, passage -> {best_match}), best -> best.dice >= {literal(float(min_dice))})"
    sort_key = "struct(best.strictness, best.dice, best.license, best.passage)"
    match_struct = f"""named_struct(
        'license', best.license, 'terms', array({sql_literals(TERMS)})[best.strictness], 'dice', best.dice,
        'offset', instr(whole, best.passage) - 1, 'passage', best.passage)"""
    sorted_matches = f"sort_array(transform({matches}, best -> {sort_key}), false)"
    return _let_sql(
        "whole", TEXT_EXPR, f"transform({sorted_matches}, best -> {match_struct})"
    )


def _best_template_sql(catalogue: list[dict]) -> str:
    """Build SQL for the best match to ``bigrams`` among the templates that pass the size filter."""
    candidates = f"""filter(from_json({literal(json.dumps(catalogue))}, '{_CATALOGUE_SCHEMA}'),
        template -> size(bigrams) >= template.fewest AND size(bigrams) <= template.most)"""
    dice = "2D * size(array_intersect(bigrams, template.bigrams)) / (size(bigrams) + size(template.bigrams))"
    return f"""array_max(transform({candidates}, template -> named_struct(
        'dice', {dice}, 'strictness', template.strictness, 'license', template.license, 'passage', passage)))"""


def _select_keywords(template: dict) -> list[str]:
    """Select the template's longest words until a passage without any of them shares too few bigrams to match."""
    pairs, keywords = [bigram.split(" ") for bigram in template["bigrams"]], []
    while len(pairs) >= template["fewest"]:
        keywords.append(max((word for pair in pairs for word in pair), key=len))
        pairs = [pair for pair in pairs if keywords[-1] not in pair]
    return keywords


def _contains_keyword_sql(text_expr: str, keywords: list[str]) -> str:
    """Build SQL that tests ``text_expr`` for any of ``keywords``. Most prose has none and can skip bigram extraction."""
    words = _words_sql(f"lower({text_expr})", shortest=min(map(len, keywords)))
    return f"exists({words}, word -> word IN ({sql_literals(keywords)}))"


def _build_catalogue(
    spark: SparkSession, templates: Sequence[Template], min_size_ratio: Fraction
) -> list[dict]:
    """Compute each template's bigrams, using the same SQL as for passages, and the passage sizes that can match it."""
    if not 0 < sum(len(template.text) for template in templates) <= MAX_TEMPLATE_CHARS:
        raise ValueError(
            f"the templates must hold between 1 and {MAX_TEMPLATE_CHARS} characters"
        )
    texts = f"array({sql_literals(template.text for template in templates)})"
    bigram_sets = spark.sql(
        f"SELECT transform({texts}, passage -> {_bigrams_sql('passage')})"
    ).first()[0]
    if not all(bigram_sets):
        raise ValueError("every template needs at least two words")
    return [
        {
            "license": template.license,
            "strictness": TERMS.index(template.terms),
            "fewest": math.ceil(len(bigrams) * min_size_ratio),
            "most": math.floor(len(bigrams) / min_size_ratio),
            "bigrams": bigrams,
        }
        for template, bigrams in zip(templates, bigram_sets)
    ]


def _bigrams_sql(passage: str) -> str:
    """Build SQL for the distinct word bigrams in the normalized ``passage``."""
    normalized = rf"regexp_replace(lower({passage}), r'(?<![\p{{L}}\p{{N}}])copyright[ (c)©]++\d{{4}}[^\n.]*', '')"
    bigrams = "transform(slice(words, 2, size(words)), (word, place) -> concat(words[place], ' ', word))"
    return _let_sql("words", _words_sql(normalized), f"array_distinct({bigrams})")


def _words_sql(lowered: str, shortest: int = 1) -> str:
    return rf"regexp_extract_all(replace({lowered}, 'licenc', 'licens'), r'[\p{{L}}\p{{N}}]{{{shortest},}}', 0)"


def _let_sql(name: str, value: str, body: str) -> str:
    """Build SQL for ``body`` with ``name`` bound to ``value``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"
