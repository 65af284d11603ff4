"""Detect the license of every file in a directory tree.

Passages that mention licensing, anywhere in a file, are compared with license templates by cosine
similarity of sparse TF-IDF vectors over word unigrams and bigrams. IDF is computed over the known
licenses, so names and versions carry the most weight, and a file's result does not depend on the
rest of the corpus. A file without its own notice inherits from the license file in the nearest
enclosing directory.
"""

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import or_

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunelift.llm.batches import with_arrow_columns
from tunelift.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tunelift.operators.joins import lookup
from tunelift.operators.ranking import first_per_key
from tunelift.storage.workspace import materialized

UNRECOGNIZED = "NOASSERTION"

# Case-insensitive keywords that mark a candidate passage. None spans words, so line wrapping cannot split them.
LICENSE_KEYWORDS = (
    "licen",
    "permission",
    "distribut",
    "reserved",
    "released",
    "commons",
)

_LICENSE_FILE_PATTERN = r"(?i)^((un)?licen[cs]e|copying)([-_][a-z0-9-]+(\.\d+)*)?(\.(txt|md|rst|lesser|lib))?$"
_WORD_PATTERN = re.compile(r"\d+(?:\.\d+)*|[^\W_]+")
_NUMBER_PATTERN = re.compile(r"\b\d")
_VERSION_PREFIX_PATTERN = re.compile(r"\bv\.? ?(?=\d)")
_VERSION_PATTERN = re.compile(
    r"(?i)(?:\bv(?:ersion|\.)?\s*|\b(?=\d\.\d))(\d+(?:\.\d+)*)"
)
_SENTENCE_END_PATTERN = re.compile(r"(?<=[.!?])\s+")
_MAX_PARAGRAPHS = 6


class TemplateIndex:
    """An inverted index from terms to their weights in the normalized template vectors."""

    def __init__(self, templates: Mapping[str, Sequence[str]], threshold: float):
        self._threshold = threshold
        self._licenses = [name for name, texts in templates.items() for _ in texts]
        self._versions = {
            name: set().union(*map(_versions, texts))
            for name, texts in templates.items()
        }
        doc_freq = Counter(
            term
            for texts in templates.values()
            for term in set().union(*map(_count_terms, texts))
        )
        self._rarity = {
            term: math.log((1 + len(templates)) / (1 + n)) + 1
            for term, n in doc_freq.items()
        }
        self._rarest = max(self._rarity.values(), default=1.0)
        self._postings: dict[str, list[tuple[int, float]]] = {}
        for template_id, text in enumerate(
            text for texts in templates.values() for text in texts
        ):
            for term, weight in self.vector(text).items():
                self._postings.setdefault(term, []).append((template_id, weight))

    def vector(self, text: str) -> dict[str, float]:
        """Return the L2-normalized TF-IDF vector of a text.

        Out-of-vocabulary terms get the maximum IDF, except those containing a number (e.g. a year), which are dropped.
        """
        counts = {
            term: n
            for term, n in _count_terms(text).items()
            if term in self._rarity or not _NUMBER_PATTERN.search(term)
        }
        weights = {
            term: (1 + math.log(n)) * self._rarity.get(term, self._rarest)
            for term, n in counts.items()
        }
        norm = math.hypot(*weights.values())
        return {term: weight / norm for term, weight in weights.items()}

    def matches(self, passage: str) -> Iterator[tuple[str, float, int]]:
        """Return (license, cosine similarity, shared term count) for each template sharing a term with the passage."""
        products = defaultdict(list)
        for term, weight in self.vector(passage).items():
            for template_id, template_weight in self._postings.get(term, ()):
                products[template_id].append(weight * template_weight)
        return (
            (self._licenses[template_id], round(sum(terms), 9), len(terms))
            for template_id, terms in products.items()
        )

    def identify(self, text: str | None) -> tuple[str | None, float | None]:
        """Return the license declared in a text and its cosine similarity.

        Each passage is matched to its most similar template. Matches are ranked by shared term count times
        squared similarity, which discounts unrelated terms, so a full license outranks an excerpt or a mention.
        A passage that names only versions unknown for its matched license is NOASSERTION. Known licenses take
        precedence over NOASSERTION, and "all rights reserved" is used only if nothing else matches.
        """
        candidates = []
        for passage in _extract_candidate_passages(text or ""):
            name, cosine, n_terms = min(
                self.matches(passage),
                key=lambda match: (-match[1], match),
                default=("", 0, 0),
            )
            if name and cosine >= self._threshold:
                known_versions = self._versions[name]
                passage_versions = _versions(passage)
                if (
                    known_versions
                    and passage_versions
                    and known_versions.isdisjoint(passage_versions)
                ):
                    name = UNRECOGNIZED
                candidates.append(
                    (
                        name == ALL_RIGHTS_RESERVED,
                        name == UNRECOGNIZED,
                        -n_terms * cosine**2,
                        name,
                        cosine,
                    )
                )
        return min(candidates)[-2:] if candidates else (None, None)

    def columns(self, texts: pa.Array) -> list[tuple]:
        """Apply ``identify`` to each text and return the license and similarity columns."""
        return list(zip(*map(self.identify, texts.to_pylist())))


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    threshold: float = 0.75,
) -> DataFrame:
    """Detect the license of each file from its ``text`` and ``path``.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` and ``found_in``. ``origin`` is
    "notice" for a passage in the file itself, "license_file" for a file with a name such as LICENSE or
    COPYING, "inherited" for a license from such a file in an enclosing directory, or "none", in which case
    the other license columns are null. ``found_in`` is the path of the file that declares the license.

    A license file that matches no template is NOASSERTION and overrides those higher in the tree, as does a
    notice with an unknown version. If a directory has several license files, the one with the highest
    similarity is used, with ties broken by path.

    Paths are slash-separated and should start with their repository. A null or empty text declares no
    license, and a null path inherits none. Invalid UTF-8 is replaced with U+FFFD. Duplicate rows get
    identical results. Other columns are not read.
    """
    path_parts = F.array_remove(F.split("path", "/"), "")
    # Only send texts that contain a license keyword to Python.
    has_keyword = reduce(
        or_, (F.lower("text").contains(keyword) for keyword in LICENSE_KEYWORDS)
    )
    prepared = files.select(
        "doc_id",
        "path",
        F.array_join(
            F.slice(path_parts, 1, F.greatest(F.size(path_parts) - 1, F.lit(0))), "/"
        ).alias("directory"),
        F.coalesce(
            F.try_element_at(path_parts, F.lit(-1)).rlike(_LICENSE_FILE_PATTERN),
            F.lit(False),
        ).alias("is_license_file"),
        F.when(has_keyword, F.make_valid_utf8("text")).alias("text"),
    )
    index = TemplateIndex(templates, threshold)
    scanned = with_arrow_columns(
        prepared, index.columns, "license string, similarity double", "text"
    ).drop("text")
    declared = F.coalesce("license", F.when(F.col("is_license_file"), UNRECOGNIZED))
    own_license = F.when(
        declared.isNotNull(),
        F.struct(
            declared.alias("license"), "similarity", F.col("path").alias("found_in")
        ),
    )
    scanned = materialized(
        scanned.withColumn("own", own_license).drop("license", "similarity")
    )

    origin = (
        F.when(F.col("is_license_file"), "license_file")
        .when(F.isnotnull("own"), "notice")
        .when(F.isnotnull("inherited"), "inherited")
        .otherwise("none")
    )
    resolved = lookup(
        scanned, _resolve_directory_licenses(scanned), ["directory"], "left"
    )
    resolved = resolved.withColumns(
        {"best": F.coalesce("own", "inherited"), "origin": origin}
    )
    return resolved.select(
        "doc_id", "path", "best.license", "best.similarity", "origin", "best.found_in"
    )


def _resolve_directory_licenses(scanned: DataFrame) -> DataFrame:
    """Resolve each directory's license from its own license file or that of the nearest ancestor with one."""
    order = [F.desc("own.similarity"), "path", "own.license"]
    license_files = first_per_key(
        scanned.filter("is_license_file"), ["directory"], order
    )
    license_files = license_files.select(
        F.col("directory").alias("ancestor"), F.col("own").alias("inherited")
    )

    depths = F.sequence(F.lit(0), F.size(F.split("directory", "/")))
    ancestors = (
        scanned.select("directory")
        .dropna()
        .distinct()
        .withColumn("depth", F.explode(depths))
    )
    ancestors = ancestors.withColumn(
        "ancestor", F.expr("substring_index(directory, '/', depth)")
    )
    nearest = first_per_key(
        lookup(ancestors, license_files, ["ancestor"]), ["directory"], [F.desc("depth")]
    )
    return nearest.select("directory", "inherited")


def _count_terms(text: str) -> Counter:
    normalized = _VERSION_PREFIX_PATTERN.sub(
        "version ", text.lower().replace("licence", "license")
    )
    words = [word.removesuffix(".0") for word in _WORD_PATTERN.findall(normalized)]
    return Counter([*words, *map(" ".join, pairwise(words))])


def _versions(text: str) -> set[str]:
    return {version.removesuffix(".0") for version in _VERSION_PATTERN.findall(text)}


def _extract_candidate_passages(text: str) -> set[str]:
    """Return the passages that may contain a license notice.

    Candidates are the full text, each line or sentence with a license keyword, and each run of paragraphs
    whose first paragraph has one. A line without words, such as a bare comment marker, ends a paragraph.
    """

    def has_keyword(passage: str) -> bool:
        return any(keyword in passage for keyword in LICENSE_KEYWORDS)

    lines = text.lower().splitlines()
    paragraphs = [
        " ".join(run)
        for has_words, run in groupby(
            lines, lambda line: bool(_WORD_PATTERN.search(line))
        )
        if has_words
    ]
    passages = {" ".join(paragraphs)}
    for line in filter(has_keyword, lines):
        passages.update(filter(has_keyword, [line, *_SENTENCE_END_PATTERN.split(line)]))
    for start in (
        i for i, paragraph in enumerate(paragraphs) if has_keyword(paragraph)
    ):
        passages.update(
            " ".join(paragraphs[start : start + n])
            for n in range(1, _MAX_PARAGRAPHS + 1)
        )
    return passages
