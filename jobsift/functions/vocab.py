"""Skill and technology vocabularies and the expressions that match them.

The lists are the matching vocabularies of the two collection pipelines and
must stay as they are, in this order, for matches to be right: order decides
which term wins in the single-alternation skill search.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Technology keywords tagged on API offers; each is tested on its own, and the
# result keeps this order.
API_KEYWORDS: list[str] = [
    "python", "java", "javascript", "c++", "c#", "php", "ruby", "swift",
    "django", "flask", "spring", "react", "angular", "vue", "laravel",
    "sql", "postgresql", "mysql", "mongodb", "oracle", "sqlite",
    "aws", "azure", "gcp", "cloud",
    "data science", "machine learning", "deep learning", "ai", "big data",
    "devops", "docker", "kubernetes", "jenkins", "git", "ci/cd",
]

# Technical skills searched in board postings as one leftmost alternation, in this order.
TECH_SKILLS: list[str] = [
    "python", "java", "javascript", "js", "c++", "c#", "ruby", "php", "swift", "kotlin",
    "sql", "nosql", "mongodb", "postgresql", "mysql", "oracle", "cassandra", "redis",
    "aws", "azure", "gcp", "cloud", "docker", "kubernetes", "k8s", "terraform", "ansible",
    "git", "github", "gitlab", "bitbucket", "jenkins", "ci/cd", "devops",
    "react", "angular", "vue", "node", "django", "flask", "spring", "laravel", "symfony",
    "html", "css", "sass", "less", "bootstrap", "tailwind",
    "tensorflow", "pytorch", "scikit-learn", "pandas", "numpy", "matplotlib",
    "hadoop", "spark", "kafka", "airflow", "nifi",
    "rest", "graphql", "soap", "api", "microservices", "soa",
    "agile", "scrum", "kanban", "jira", "confluence",
    "linux", "unix", "windows", "macos", "bash", "powershell",
    "mobile", "android", "ios", "react native", "flutter",
    "data science", "machine learning", "ml", "deep learning", "dl", "ai", "nlp",
    "data engineer", "data analyst", "bi", "business intelligence", "tableau", "power bi",
    "seo", "sem", "google analytics", "google ads", "facebook ads",
    "ux", "ui", "user experience", "user interface", "figma", "sketch", "adobe xd",
    "photoshop", "illustrator", "indesign", "after effects", "premiere pro",
]

# Language names, each tested separately as a whole word and kept untranslated.
LANGUAGES: list[str] = [
    "anglais", "english", "français", "french", "allemand", "german",
    "espagnol", "spanish", "italien", "italian", "chinois", "chinese",
    "japonais", "japanese", "russe", "russian", "arabe", "arabic",
]


def _word(term: str) -> str:
    return r"(?U)\b" + re.escape(term) + r"\b"


def _may_share_start(a: str, b: str) -> bool:
    """Whether terms ``a`` and ``b`` can both match whole-word at one position.

    That needs one to be a prefix of the other with a non-word character right
    after the shorter one (as ``react`` / ``react native``).
    """
    short, long_ = (a, b) if len(a) <= len(b) else (b, a)
    return short != long_ and long_.startswith(short) and not re.match(r"\w", long_[len(short)])


def whole_word_hits(low: Column, vocabulary: Sequence[str]) -> Column:
    """Array of the terms of ``vocabulary`` occurring as whole words in ``low`` (repeats possible).

    Equivalent to testing every term on its own, but done in one scan: a
    zero-width lookahead alternation reports the term starting at each
    position. Terms that could start at the same position as another term
    are tested separately.
    """
    terms = list(dict.fromkeys(vocabulary))
    shared = {t for t in terms for u in terms if _may_share_start(t, u)}
    single = [t for t in terms if t not in shared]
    found = []
    if single:
        scan = r"(?U)(?=\b(" + "|".join(re.escape(t) for t in single) + r")\b)"
        found.append(F.regexp_extract_all(low, F.lit(scan), 1))
    if shared:
        found.append(F.array_compact(F.array(*[F.when(low.rlike(_word(t)), F.lit(t)) for t in terms
                                               if t in shared])))
    return found[0] if len(found) == 1 else F.concat(*found)


def tag_keywords(text: Column, vocabulary: Sequence[str] = API_KEYWORDS) -> Column:
    """Terms of ``vocabulary`` found as whole words in the lower-cased text, in vocabulary order.

    Null or empty text gives an empty array.
    """
    low = F.lower(F.coalesce(text, F.lit("")))
    ordered = F.array(*[F.lit(t) for t in dict.fromkeys(vocabulary)])
    # array_intersect keeps the order of its first argument.
    return F.array_intersect(ordered, whole_word_hits(low, vocabulary))


def extract_skills(text: Column, technical: Sequence[str] = TECH_SKILLS,
                   languages: Sequence[str] = LANGUAGES) -> Column:
    """Distinct skills of a raw description, sorted.

    Technical terms are found by one leftmost, non-overlapping alternation in
    vocabulary order (so ``react native`` yields ``react``); each language
    name is tested on its own.
    """
    low = F.lower(F.coalesce(text, F.lit("")))
    alternation = r"(?U)\b(" + "|".join(re.escape(t) for t in technical) + r")\b"
    tech = F.regexp_extract_all(low, F.lit(alternation), 1)
    return F.array_sort(F.array_distinct(F.concat(tech, whole_word_hits(low, languages))))


def technology_flags(keywords: Column) -> dict[str, Column]:
    """The six 0/1 technology flags and the keyword count of a keyword array."""
    flags = {
        "has_python": "python", "has_java": "java", "has_javascript": "javascript",
        "has_sql": "sql", "has_aws": "aws", "has_machine_learning": "machine learning",
    }
    out = {"keyword_count": F.size(keywords).cast("int")}
    out.update({name: F.array_contains(keywords, term).cast("int") for name, term in flags.items()})
    return out
