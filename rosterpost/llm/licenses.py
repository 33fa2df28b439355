"""Per-file licence detection in pure Spark SQL.

Notices and licence files are matched against templates by TF-IDF cosine similarity. Vectors are
stored sparsely, one row per term, and each distinct passage is scored once regardless of how many files
contain it. A file without its own notice inherits the licence of the nearest ancestor folder with a
recognized licence file, which is resolved by joining each folder's ancestors to the licensed folders.
"""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterpost.functions.sql import pushdown_barrier, is_in, literal, literals
from rosterpost.llm.frames import pack_columns, settle, unpack_columns
from rosterpost.llm.license_templates import CLAUSE_KEYWORDS, RIGHTS_RESERVED, TEMPLATES
from rosterpost.operators.columns import set_columns
from rosterpost.operators.grouping import aggregate
from rosterpost.operators.joins import enrich

_TERM_PATTERN = r"\p{L}+|\p{N}+(?:\.\p{N}+)*+"
_PARAGRAPH_BREAK = r"\n[^\p{L}\p{N}\n]*+\n"
_SENTENCE_BREAK = r"""[.!?][\p{Pe}\p{Pf}"']*+[\s\p{Z}]|[。！？]"""
_LICENSE_FILE_PATTERN = (
    r"(?i)(?:^|/)(?:(?:un)?licen[cs]e|copying)(?:[-_][^/]*|\.(?:txt|md|rst|lesser))?\z"
)
_IS_LICENSE_FILE = f"coalesce(path RLIKE {literal(_LICENSE_FILE_PATTERN)}, false)"
_PARENT_DIR_EXPR = "regexp_extract(path, '(?s)^.*/', 0)"


def _terms(text_expr: str) -> str:
    return f"regexp_extract_all({text_expr}, {literal(_TERM_PATTERN)}, 0)"


def _term_frequencies(texts_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the sublinear term frequency ``tf`` for each key and each ``term`` in its ``text``."""
    terms_df = texts_df.selectExpr(*keys, f"explode({_terms('lower(text)')}) AS term")
    return aggregate(terms_df, [*keys, "term"], tf="1 + ln(count(*))")


def _idf(n_templates: int, doc_freq_expr: str) -> str:
    return f"1 + ln({n_templates + 1} / ({doc_freq_expr} + 1))"


def _template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> DataFrame:
    """Return each ``term`` with its ``idf`` and its ``entries`` in the L2-normalized template vectors."""
    rows = ", ".join(
        f"({literals([template_id, *template])})"
        for template_id, template in enumerate(templates)
    )
    terms_df = _term_frequencies(
        spark.sql(f"VALUES {rows} AS templates(template, license, text)"),
        ["template", "license"],
    )
    terms_df = set_columns(
        terms_df, idf=_idf(len(templates), "count(*) OVER (PARTITION BY term)")
    )
    terms_df = set_columns(
        terms_df,
        weight="tf * idf / sqrt(sum(pow(tf * idf, 2)) OVER (PARTITION BY template))",
    )
    return settle(
        aggregate(
            terms_df,
            ["term", "idf"],
            entries="collect_list(struct(template, license, weight))",
        )
    )


class _SimilarityPrefilter:
    """Builds two SQL predicates on lowercase text that never reject a passage reaching ``min_similarity``.

    Both rely on the same bound: cosine similarity is at most the norm of either unit vector over the shared terms.
    """

    def __init__(self, vectors_df: DataFrame, n_templates: int, min_similarity: float):
        # Subtract a small tolerance because similarities are rounded.
        self._least_square = max(min_similarity - 1e-6, 0.0) ** 2
        self._unknown_idf = _idf(n_templates, "0")
        self._squared_idfs = {}
        by_template = defaultdict(dict)
        for term, idf, entries in sorted(
            vectors_df.collect(), key=lambda row: (row.idf, row.term)
        ):
            self._squared_idfs[term] = idf**2
            for entry in entries:
                by_template[entry.template][term] = entry.weight

        self.one_word_templates = [
            term
            for weights in by_template.values()
            if len(weights) == 1
            for term in weights
        ]
        self._cues = set()
        for weights in by_template.values():
            remaining_sq_norm = 1.0
            # Any order is lossless. High-weight terms keep the cue set small, and long terms are rare in prose.
            for term, weight in sorted(
                weights.items(), key=lambda pair: -len(pair[0]) * pair[1]
            ):
                if remaining_sq_norm < self._least_square:
                    break
                self._cues.add(term)
                remaining_sq_norm -= weight**2

    def has_cue(self, text_expr: str) -> str:
        """Build a predicate that checks for a cue term, at least one of which is needed to match any template."""
        return (
            f"exists({_terms(text_expr)}, term -> {is_in('term', sorted(self._cues))})"
        )

    def is_familiar(self, text_expr: str) -> str:
        """Build a predicate that checks whether template terms can account for enough of the text vector's norm.

        The squared ``tf`` of a term that occurs ``n`` times lies between 1 and ``4 / e * n``.
        """
        is_known = is_in("term", self._squared_idfs)
        sq_idf_map = f"map({literals([value for pair in self._squared_idfs.items() for value in pair])})"
        known_max = f"4 / e() * aggregate(terms, 0D, (total, term) -> total + IF({is_known}, {sq_idf_map}[term], 0))"
        unknown_min = f"pow({self._unknown_idf}, 2) * size(array_distinct(filter(terms, term -> NOT {is_known})))"
        can_match = f"{literal(1 - self._least_square)} * {known_max} >= {literal(self._least_square)} * {unknown_min}"
        return f"exists(array({_terms(text_expr)}), terms -> {can_match})"


def _extract_candidate_passages(
    files_df: DataFrame, prefilter: _SimilarityPrefilter, clause_keywords: Sequence[str]
) -> DataFrame:
    """Extract the sentences, lines, paragraphs and full licence file texts that pass the prefilter, per ``file``.

    To match notices with one clause per paragraph, paragraphs are also concatenated in two ways: each
    consecutive run that passes the vocabulary check, and all that contain one of the ``clause_keywords``.
    """
    line_break = literal("\n")
    lowercase_df = files_df.selectExpr(
        "file",
        "folder",
        "is_license_file",
        f"{pushdown_barrier('lower(row.text)')} AS text",
    )
    candidates_df = set_columns(
        lowercase_df.filter(prefilter.has_cue("text")),
        lines=f"split(text, {line_break})",
        paragraphs=f"split(text, {literal(_PARAGRAPH_BREAK)})",
    )
    unwrapped = f"IF({prefilter.is_familiar('piece')}, replace(piece, {line_break}, ' '), {line_break})"
    runs = f"split(array_join(transform(paragraphs, piece -> {unwrapped}), ' '), {line_break})"
    is_clause = (
        f"exists(array({literals(clause_keywords)}), word -> contains(piece, word))"
    )
    clauses = f"array(array_join(filter(paragraphs, piece -> {is_clause}), ' '))"
    full_text = "IF(is_license_file, array(text), array())"
    sentences = f"flatten(transform(array_union(lines, paragraphs), piece -> split(piece, {literal(_SENTENCE_BREAK)})))"
    segments = f"array_distinct(concat({sentences}, lines, paragraphs, {runs}, {clauses}, {full_text}))"
    # A single word may be ordinary prose that matches a licence name, such as the German "Mit."
    is_unambiguous = f"""size(array_distinct({_terms('piece')})) > 1 OR {is_clause}
        OR exists({_terms('piece')}, term -> {is_in('term', prefilter.one_word_templates)})
        OR (is_license_file AND array_contains(lines, piece))"""
    passes_prefilter = (
        f"{prefilter.has_cue('piece')} AND {prefilter.is_familiar('piece')}"
    )
    passages = f"filter({segments}, piece -> {passes_prefilter} AND ({is_unambiguous}))"
    passages_df = candidates_df.selectExpr(
        "file", "folder", "is_license_file", f"explode({passages}) AS text"
    )
    return set_columns(passages_df, passage="xxhash64(text)")


def _best_matches(
    passages_df: DataFrame,
    vectors_df: DataFrame,
    n_templates: int,
    min_similarity: float,
) -> DataFrame:
    """Return the best ``match`` for each recognized ``passage``, as a struct that sorts from worst to best."""
    terms_df = _term_frequencies(
        passages_df.select("passage", "text").distinct(), ["passage"]
    )
    joined_df = enrich(terms_df, vectors_df, ["term"])
    tfidf_df = set_columns(
        joined_df, value=f"tf * coalesce(idf, {_idf(n_templates, '0')})"
    )
    normalized_df = set_columns(
        tfidf_df, value="value / sqrt(sum(value * value) OVER (PARTITION BY passage))"
    )
    pairs_df = normalized_df.selectExpr("passage", "value", "inline(entries)")
    scores_df = aggregate(
        pairs_df,
        ["passage", "template", "license"],
        similarity="round(sum(value * weight), 9)",
    )
    best_match_expr = f"max(struct(license <> {literal(RIGHTS_RESERVED)} AS is_grant, similarity, license))"
    return aggregate(
        scores_df.filter(F.col("similarity") >= min_similarity),
        ["passage"],
        match=best_match_expr,
    )


def _resolve_inherited_licenses(
    folders_df: DataFrame, licensed_df: DataFrame
) -> DataFrame:
    """Return the ``nearest`` licensed ancestor of each ``folder`` (including itself), along with its match."""
    path_parts_df = folders_df.selectExpr("folder", "split(folder, '/') AS names")
    ancestors_expr = "transform(names, (name, depth) -> array_join(array_append(slice(names, 1, depth), ''), '/'))"
    ancestors_df = path_parts_df.selectExpr(
        "folder", f"explode({ancestors_expr}) AS ancestor"
    )
    matched_df = enrich(
        ancestors_df,
        licensed_df.withColumnRenamed("folder", "ancestor"),
        ["ancestor"],
        "inner",
    )
    return aggregate(
        matched_df,
        ["folder"],
        nearest="max_by(struct(ancestor, match), length(ancestor))",
    )


def scan_licenses(
    files_df: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_similarity: float = 0.7,
    clause_keywords: Sequence[str] = CLAUSE_KEYWORDS,
) -> DataFrame:
    """Add ``license``, ``similarity``, ``origin`` and ``inherited_from`` to rows with a ``path`` and a ``text``.

    ``templates`` are (licence, text) pairs; terms are weighted by inverse document frequency across them.
    Every sentence, line and paragraph is scored, regardless of position. So are runs of adjacent paragraphs
    that use the template vocabulary, the concatenation of all paragraphs with one of the ``clause_keywords``,
    and the full text of files named like ``LICENSE`` or ``COPYING``. The prefilter skips only passages that
    cannot reach ``min_similarity``. A single word counts only if it is a whole template, is a line of a licence
    file, or contains one of the ``clause_keywords``. The most similar match is selected, with ties going to the
    licence name that sorts last. Any licence grant takes precedence over "all rights reserved".

    ``origin`` is ``notice``, ``license_file``, ``inherited`` or ``none`` (with the other three columns null).
    Rows with null or empty text can only inherit a licence, and rows with a null path cannot inherit.
    Unrecognized licence files are ignored, and text is never truncated. Returns one row per input row,
    including duplicates, so empty input produces empty output. Input columns that share a name with one of
    the four output columns are replaced.
    """
    packed_df = pack_columns(
        files_df,
        file="xxhash64(path, text)",
        folder=_PARENT_DIR_EXPR,
        is_license_file=_IS_LICENSE_FILE,
    )
    vectors_df = _template_vectors(files_df.sparkSession, templates)
    passages_df = settle(
        _extract_candidate_passages(
            packed_df,
            _SimilarityPrefilter(vectors_df, len(templates), min_similarity),
            clause_keywords,
        )
    )
    best_matches_df = _best_matches(
        passages_df, vectors_df, len(templates), min_similarity
    )
    matched_df = enrich(passages_df.drop("text"), best_matches_df, ["passage"], "inner")
    file_matches_df = settle(
        aggregate(matched_df, ["file", "folder", "is_license_file"], match="max(match)")
    )

    licensed_df = aggregate(
        file_matches_df.filter("is_license_file"), ["folder"], match="max(match)"
    )
    resolved_df = enrich(
        packed_df,
        _resolve_inherited_licenses(packed_df.select("folder").distinct(), licensed_df),
        ["folder"],
    )
    resolved_df = enrich(resolved_df, file_matches_df.select("file", "match"), ["file"])
    return unpack_columns(
        resolved_df,
        license="coalesce(match, nearest.match).license",
        similarity="coalesce(match, nearest.match).similarity",
        origin="""CASE
            WHEN match IS NOT NULL THEN IF(is_license_file, 'license_file', 'notice')
            WHEN nearest IS NOT NULL THEN 'inherited'
            ELSE 'none'
        END""",
        inherited_from="CASE WHEN match IS NULL THEN nearest.ancestor END",
    )
