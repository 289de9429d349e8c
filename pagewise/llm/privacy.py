r"""Finding and removing personal data, and the words that give it away.

Addresses and numbers are found by pattern. The documents that hold them also hold ordinary words, and
some of those identify the same person or account on their own. The corpus tells which: a word's
disclosure is its pointwise mutual information with the protected value, divided by the value's own
information content. At 1 the word occurs only with that value and reveals it fully; words at or
above a threshold are removed wherever they stand, also from documents without the value.

The patterns use possessive repeats and start only where a run of their characters starts (or right
after the previous match), so that a text of one long run takes linear time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagewise.llm.common import SPACES, staged

#: Kinds in their order within equal starts, and the digits that a match may have.
KINDS = ("email", "ip", "card", "phone", "term")

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must contain for a pattern to match at all; cheaper to look for.
HINTS = {"email": "@", "ip": "[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
TERM_START, TERM_END = r"(?<![^\x20\x09-\x0D])", r"(?=[,;:.!?]*+(?:[\x20\x09-\x0D]|$))"
TERM = TERM_START + r"\p{L}{3,}+" + TERM_END
OCTET = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"

# Doubles every second digit from the right and sums the digits of the results.
_LUHN = r"""aggregate(transform(regexp_extract_all(reverse({digits}), '.', 0), (d, i) -> cast(d as int) * (1 + i % 2)),
  0L, (s, n) -> s + n div 10 + n % 10) % 10 = 0"""
_DIGITS = "regexp_replace(m.value, '[^0-9]', '')"

VALID = {
    "email": "true",
    "ip": f"m.value rlike '^{OCTET}(?:[.]{OCTET}){{3}}$'",
    "card": f"length({_DIGITS}) between 12 and 19 and {_LUHN.format(digits=_DIGITS)}",
    "phone": f"length({_DIGITS}) between 9 and 15",
}
#: What tells a value from others, however it is written.
SAME = {"email": "lower(m.value)", "ip": "m.value", "card": _DIGITS, "phone": _DIGITS}

#: Two texts that agree in one of these bands, each two smallest hashes of runs of three words, count as copies.
BANDS = 4
_COPY_KEYS = rf"""transform(array(split(_text, r'{SPACES}')), w ->
  transform(sequence(0, greatest(size(w) - 3, 0)), i -> xxhash64(slice(w, i + 1, 3))))"""
_COPY_KEYS = f"""transform({_COPY_KEYS}, h -> transform(sequence(1, {BANDS}), b -> xxhash64(b,
  array_min(transform(h, x -> xxhash64(x, b))), array_min(transform(h, x -> xxhash64(x, -b))))))[0]"""


def found(text: str, pattern: str) -> str:
    """SQL for all matches of ``pattern``, itself SQL, in ``text``: an array of (start, end, value).

    Places count code points from 0, with the end exclusive. They follow from the lengths of the
    matches and of the pieces between them.
    """
    pieces = f"split({text}, {pattern}, -1)"
    return f"""aggregate(
      zip_with({pieces}, regexp_extract_all({text}, {pattern}, 0), (gap, hit) -> named_struct('gap', gap, 'hit', hit)),
      named_struct('at', 0, 'all', cast(array() as array<struct<start: int, end: int, value: string>>)),
      (s, z) -> if(z.hit is null, s, named_struct(
        'at', s.at + length(z.gap) + length(z.hit),
        'all', concat(s.all, array(named_struct(
          'start', s.at + length(z.gap), 'end', s.at + length(z.gap) + length(z.hit), 'value', z.hit))))),
      s -> s.all)"""


def _entities() -> str:
    """SQL for the valid matches of every kind in ``_text``."""
    kinds = []
    for rank, kind in enumerate(KINDS[:4]):
        pattern = f"r'{PATTERNS[kind]}'"
        matches = f"transform(filter({found('_text', pattern)}, m -> {VALID[kind]}), " + (
            f"m -> named_struct('start', m.start, 'rank', {rank}, 'end', m.end, 'value', xxhash64({SAME[kind]})))"
        )
        kinds.append(f"if(_text rlike r'{HINTS[kind]}', {matches}, null)")
    return f"flatten(filter(array({', '.join(kinds)}), k -> k is not null))"


def disclosing_terms(spans: DataFrame, docs: DataFrame, threshold: float, min_documents: int) -> DataFrame:
    """(term): words that disclose a protected value, by counts over all ``docs`` (_doc, _text).

    A word must share ``min_documents`` documents with the value that are no copies of each other, as
    all words of a copied text go together. So only values in that many documents are looked at.
    """
    values = spans.select("_doc", F.explode("_found.value").alias("value")).distinct()
    repeated = values.groupBy("value").agg(F.count(F.lit(1)).alias("value_docs"))
    repeated = staged(repeated.where(F.col("value_docs") >= min_documents), "repeated-values")
    holders = staged(values.join(repeated, "value"), "documents-of-values")
    words = F.array_distinct(F.expr(f"transform(regexp_extract_all(_text, r'{TERM}', 0), w -> lower(w))"))
    texts = docs.join(holders.select("_doc").distinct(), "_doc", "left_semi").dropDuplicates(["_doc"])
    texts = staged(texts.select("_doc", words.alias("_words"), F.expr(_COPY_KEYS).alias("_keys")), "texts-with-values")
    # The first document of each band is no copy in it; one that is first in all its bands is new evidence.
    fresh = (
        holders.join(texts.select("_doc", F.explode("_keys").alias("key")), "_doc")
        .groupBy("value", "key")
        .agg(F.min("_doc").alias("_doc"))
        .groupBy("value", "_doc")
        .agg(F.count(F.lit(1)).alias("firsts"))
        .where(F.col("firsts") == BANDS)
    )
    together = (
        holders.join(staged(fresh, "new-evidence"), ["value", "_doc"], "left")
        .join(texts.select("_doc", "_words"), "_doc")
        .select("value", "value_docs", "firsts", F.explode("_words").alias("term"))
        .groupBy("value", "value_docs", "term")
        .agg(F.count(F.lit(1)).alias("both"), F.count("firsts").alias("new"))
        .where(F.col("new") >= min_documents)
    )
    together = staged(together, "terms-with-values")
    with_term = (
        docs.select(F.explode(words).alias("term"))
        .join(together.select("term").distinct(), "term", "left_semi")
        .groupBy("term")
        .agg(F.count(F.lit(1)).alias("term_docs"))
    )
    total = float(max(docs.count(), 1))
    content = F.log2(F.lit(total) / F.col("value_docs"))
    mutual = F.log2(F.col("both") * total / (F.col("value_docs") * F.col("term_docs")))
    telling = together.join(with_term, "term").where((content > 0) & (mutual >= content * threshold))
    return telling.select("term").distinct()


def term_spans(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """(_doc, _terms): every place of one of the ``terms`` in ``docs`` (_doc, _text)."""
    written = F.array_distinct(F.expr(f"regexp_extract_all(_text, r'{TERM}', 0)"))
    hits = (
        docs.select("_doc", F.explode(written).alias("word"))
        .withColumn("term", F.lower("word"))
        .join(terms, "term")
        .groupBy("_doc")
        .agg(F.array_join(F.collect_set("word"), "|").alias("_any"))
    )
    places = found("_text", f"concat(r'{TERM_START}(?:', _any, r'){TERM_END}')")
    return docs.join(staged(hits, "documents-with-terms"), "_doc").dropDuplicates(["_doc"]).selectExpr(
        "_doc", f"transform({places}, m -> named_struct('start', m.start, 'rank', 4, 'end', m.end)) as _terms"
    )


def find_personal_data(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    threshold: float = 0.9,
    min_documents: int = 3,
) -> DataFrame:
    """One row per document: doc_id and its spans (start, rank, end, kind), sorted.

    Kinds are email, ip, card and phone, by pattern, and term for words that disclose one of them,
    wherever they stand. A NULL text has no spans. Rows that repeat an id and its text have
    the same spans.
    """
    keyed = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    keyed = keyed.withColumn("_doc", F.xxhash64("doc_id", "_text"))
    spans = staged(keyed.select("doc_id", "_doc", F.expr(_entities()).alias("_found")), "personal-data")
    texts = keyed.select("_doc", "_text")
    telling = staged(disclosing_terms(spans, texts, threshold, min_documents), "disclosing-terms")
    words = term_spans(texts, telling)
    own = "transform(_found, m -> named_struct('start', m.start, 'rank', m.rank, 'end', m.end))"
    kinds = "array(" + ", ".join(f"'{k}'" for k in KINDS) + ")"
    return spans.join(staged(words, "term-spans"), "_doc", "left").selectExpr(
        "doc_id",
        f"""transform(array_sort(concat({own}, coalesce(_terms, array()))), s -> named_struct(
              'start', s.start, 'rank', s.rank, 'end', s.end, 'kind', {kinds}[s.rank])) as spans""",
    )


def redact(docs: DataFrame, spans: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of ``text`` replaced by its kind in brackets, such as [email].

    ``spans`` comes from ``find_personal_data`` and needs unique ids. Of overlapping spans the earliest is
    named and the rest of the others is removed with it. Documents without spans stay as they are.
    """
    hit = spans.where(F.size("spans") > 0).select(F.col("doc_id").alias("_id"), F.col("spans").alias("_spans"))
    joined = docs.join(hit, F.col(doc_id) == F.col("_id"), "left")
    source = f"`{text}`"
    cleaned = F.expr(
        f"""if(_spans is null, {source}, aggregate(_spans,
          named_struct('at', 0, 'out', cast(array() as array<string>)),
          (s, m) -> named_struct('at', greatest(s.at, m.end), 'out', if(m.start < s.at, s.out, concat(s.out,
            array(substring({source}, s.at + 1, m.start - s.at), concat('[', m.kind, ']'))))),
          s -> concat(array_join(s.out, ''), substring({source}, s.at + 1))))"""
    )
    return joined.select(*[cleaned.alias(c) if c == text else F.col(c) for c in docs.columns])


def personal_data_report(docs: DataFrame) -> DataFrame:
    """Counts per kind and the spans as text, ``kind:start:end`` joined by commas, one row per document.

    base_sha256 is the SHA-256 of the spans found by pattern alone, written the same way.
    """
    listed = "array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"
    counts = [f"cast(size(filter(spans, s -> s.rank = {i})) as bigint) as n_{k}" for i, k in enumerate(KINDS)]
    return find_personal_data(docs).selectExpr(
        "doc_id",
        *counts[:4],
        "sha2(" + listed.format(spans="filter(spans, s -> s.rank < 4)") + ", 256) as base_sha256",
        listed.format(spans="spans") + " as spans",
        counts[4],
    )
