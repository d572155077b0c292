"""Personal data: exact identifiers, and the words of the same texts that give them away.

Emails, IP addresses, card numbers and phone numbers are found by pattern.  Each
is then a protected entity.  Over the whole corpus, a word that shares texts with an
entity discloses as much of it as their pointwise mutual information; where that
reaches a share of the entity's own information content, the word would let a
reader recover what was taken out, so it is generalised or removed as well.

Most identifiers stand in a single text, where every rare word meets them equally
often.  Being rare is therefore no proof: words with equal claims to an entity share
its information, so a text full of rare words gives none of them away.  What
identifiers have in common is their surroundings.  Taken together as one entity,
they are disclosed by words that stand beside an identifier in most of their texts,
as names do.

A disclosing word gives its entity away wherever it stands, so it is looked for in all
texts, also in those that hold no identifier themselves.

Everything here is column expressions and joins.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sandlake.llm.texts import for_join, written

#: Each kind with its pattern, a cheap test that a text may hold one, and the condition that a match must meet.
#: Lookbehinds only spare restarts inside a run that has already failed.
BYTE = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
KINDS = {
    "email": (r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
              "contains(text, '@')", "true"),
    "ip": (r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"text rlike r'[0-9]\.[0-9]'",
           rf"m.value rlike r'^{BYTE}(?:\.{BYTE}){{3}}$'"),
    "card": (r"[0-9](?:[ -]?[0-9])++", "text rlike '[0-9][ -]?[0-9]'",
             "length(regexp_replace(m.value, '[ -]', '')) between 13 and 19 and luhn_check(regexp_replace(m.value, '[ -]', ''))"),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", "contains(text, '+')",
              "length(regexp_replace(m.value, '[^0-9]', '')) between 9 and 15"),
}
WORD = r"[\p{L}\p{N}]{4,}"
#: Matches whose places are added up at a time, so that the work grows with the length of a text and not its square.
BLOCK = 512
#: Texts without the entity that every word is taken to have been seen in besides its own, so that few texts prove less.
UNSEEN = 0.5
#: Code points between an identifier and a word that stands beside it, at most.
REACH = 24
NO_SPANS = "cast(array() as array<struct<start:bigint,end:bigint,value:string>>)"


def matches(text: str, pattern: str) -> str:
    """SQL for the matches of ``pattern`` with their code-point positions.

    The pieces between matches and the matches themselves alternate, so adding up their lengths gives the places.
    """
    block = f"""aggregate(slice(pieces, {BLOCK} * b + 1, {BLOCK}), named_struct('at', done.at, 'out', {NO_SPANS}),
        (s, x) -> named_struct('at', s.at + length(x.gap) + coalesce(length(x.hit), 0), 'out', if(x.hit is null, s.out,
            concat(s.out, array(named_struct('start', s.at + length(x.gap), 'end', s.at + length(x.gap) + length(x.hit),
                                             'value', x.hit))))))"""
    return f"""transform(array(zip_with(split({text}, r'{pattern}', -1), regexp_extract_all({text}, r'({pattern})', 1),
                                        (gap, hit) -> named_struct('gap', gap, 'hit', hit))),
        pieces -> aggregate(sequence(0, (size(pieces) - 1) div {BLOCK}), named_struct('at', 0L, 'out', array({NO_SPANS})),
            (done, b) -> transform(array({block}), s -> named_struct('at', s.at, 'out', concat(done.out, array(s.out))))[0],
            done -> flatten(done.out)))[0]"""


def identifiers() -> Column:
    """All identifiers of the column ``text``, as ``(kind, start, end, value)`` in the order of kinds and places."""
    found = [f"transform(if({may}, filter({matches('text', pattern)}, m -> {valid}), {NO_SPANS}), "
             f"m -> named_struct('kind', '{kind}', 'start', m.start, 'end', m.end, 'value', m.value))"
             for kind, (pattern, may, valid) in KINDS.items()]
    return F.expr(f"concat({', '.join(found)})")


def places_near(places: DataFrame, held: DataFrame) -> DataFrame:
    """``version``, ``start`` and ``word`` of the places beside an identifier or, if ``inside``, part of one.

    Both sides are filed by stretches of the text, so a text with many identifiers is compared stretch by stretch.
    """
    identifiers_at = held.select("version", F.col("start").alias("from"), F.col("end").alias("to"), F.expr(
        f"explode(sequence(greatest(start - {REACH}, 0) div {REACH}, (end + {REACH}) div {REACH}))").alias("stretch"))
    words_at = places.select("version", "start", "end", "word", F.expr(
        f"explode(sequence(start div {REACH}, end div {REACH}))").alias("stretch"))
    return words_at.join(for_join(written(identifiers_at, "stretches")), ["version", "stretch"]).where(
        (F.col("start") <= F.col("to") + REACH) & (F.col("from") <= F.col("end") + REACH)).groupBy("version", "start", "word").agg(
        F.max((F.col("start") < F.col("to")) & (F.col("from") < F.col("end"))).alias("inside"))


def word_hashes() -> Column:
    """The different words of the column ``text``, each as the hash of its lower-case form."""
    return F.expr(f"array_distinct(transform(regexp_extract_all(text, r'({WORD})', 1), w -> xxhash64(lower(w))))")


def as_terms(places: DataFrame) -> DataFrame:
    """``version`` and ``terms``: the sorted ``places`` of each text."""
    return places.groupBy("version").agg(F.array_sort(F.collect_set(
        F.struct(F.lit("term").alias("kind"), "start", "end", "value"))).alias("terms"))


def terms_elsewhere(texts: DataFrame, holding: DataFrame, disclosing: DataFrame) -> DataFrame:
    """``version`` and ``terms`` of the texts outside ``holding`` with one of the ``disclosing`` words.

    Only texts with such a word have the places of their words worked out.
    """
    met = texts.select("version", F.explode(word_hashes()).alias("word")).join(for_join(disclosing), "word").select("version").distinct()
    met = for_join(written(met.join(holding.select("version"), "version", "left_anti"), "met"))
    places = texts.join(met, "version").select("version", F.expr(f"inline({matches('text', WORD)})"))
    return written(as_terms(places.withColumn("word", F.xxhash64(F.lower("value"))).join(for_join(disclosing), "word")), "elsewhere")


def disclosing_terms(found: DataFrame, texts: DataFrame, words: DataFrame, documents: int, share: float) -> tuple[DataFrame, DataFrame]:
    """``version`` and ``terms`` of the texts with words that give away an entity: those in ``found``, and all others.

    ``found`` has the identifiers and word places of each different text with identifiers,
    ``texts`` all texts, and ``words`` the number of different texts of every word.  Words are known by their
    64-bit hashes, so none is shuffled.  Entities that stand in the same texts are weighed as one.  Pairs that could not disclose enough even if
    they always met are dropped before they are counted.
    """
    def discloses(both: Column, rivals: Column = F.lit(1)) -> Column:
        information = F.log(documents / F.col("of_entity"))
        mutual = F.log(both * documents / (F.col("of_entity") * (F.greatest("of_word", both) + UNSEEN) * rivals))
        return (information > 0) & (mutual >= share * information)

    held = found.select("version", F.inline("base"))
    spelled = found.select("version", F.inline("places")).withColumn("word", F.xxhash64(F.lower("value")))
    places = spelled.drop("value")
    near = written(places_near(places, held), "near")
    inside = for_join(written(near.where("inside").select("version", "start"), "inside"))
    free = places.join(inside, ["version", "start"], "left_anti")

    # All identifiers as one entity: words that mostly stand beside one.
    beside = near.where("not inside").select("version", "word").distinct()
    needed = (found.count() / documents) ** (1 - share)
    companions = beside.groupBy("word").agg(F.count(F.lit(1)).alias("of_beside")).join(words, "word").where(
        F.col("of_beside") >= needed * F.col("of_word"))

    # Each identifier by itself, in the whole of its texts.
    held = held.select("version", F.col("value").alias("entity")).distinct()
    entities = written(held.groupBy("entity").agg(
        F.count(F.lit(1)).alias("of_entity"), F.bit_xor("version").alias("holders")), "entities")
    groups = held.join(entities, "entity").select("version", "of_entity", "holders").distinct()
    pairs = written(free.select("version", "word").distinct().join(words, "word").join(groups, "version").where(
        discloses(F.least("of_entity", "of_word"))), "pairs")
    entity = ["of_entity", "holders"]
    telling = written(pairs.groupBy(*entity, "word", "of_word").agg(F.count(F.lit(1)).alias("both")).where(
        discloses(F.col("both"))), "telling")
    sure = telling.join(telling.groupBy(*entity).agg(F.count(F.lit(1)).alias("rivals")), entity).where(
        discloses(F.col("both"), F.col("rivals")))
    disclosing = written(companions.select("word").union(sure.select("word")).distinct(), "disclosing")

    here = spelled.join(for_join(disclosing), "word")
    only_here = here.groupBy("word").agg(F.count_distinct("version").alias("of_found"))
    shared = written(only_here.join(words, "word").where("of_word > of_found").select("word"), "shared")
    return (written(as_terms(here.join(inside, ["version", "start"], "left_anti")), "terms"),
            terms_elsewhere(texts, found, shared))


def with_spans(docs: DataFrame, keep: list[str], share: float, text: str) -> DataFrame:
    """The columns ``keep`` of every row as the struct ``doc``, with its own ``base`` and ``terms``.

    Identifiers are found within the row and terms are joined by the text, so no row depends on its doc_id.
    """
    texts = docs.select(F.struct(*(F.col(f"`{c}`") for c in keep)).alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    texts = texts.withColumn("version", F.xxhash64("text"))
    places = F.expr(f"if(size(base) > 0, {matches('text', WORD)}, {NO_SPANS})")
    found = written(texts.withColumn("base", identifiers()).select(
        "doc", "version", "base", places.alias("places"), F.monotonically_increasing_id().alias("row")), "identifiers")
    copied = written(found.groupBy("version").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("copies")).where(
        "copies > 1"), "copies")
    holding = found.where(F.size("base") > 0)
    different = holding.select("version", "base", "places", "row").join(for_join(copied), "version", "left").where(
        "row = coalesce(first, row)")
    # Each copy counts as its part of one text; rounding takes away what the fractions lack.
    words = written(texts.join(for_join(copied.select("version", "copies")), "version", "left").select(
        F.explode(word_hashes()).alias("word"),
        (1 / F.coalesce("copies", F.lit(1))).alias("part")).groupBy("word").agg(F.round(F.sum("part")).alias("of_word")), "words")
    extra = copied.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0))).first()[0]
    terms, elsewhere = disclosing_terms(different, texts, words, max(found.count() - extra, 1), share)
    none = F.array().cast(terms.schema["terms"].dataType)
    others, met = found.where(F.size("base") == 0), for_join(elsewhere.select("version"))
    judged = holding.union(others.join(met, "version", "left_semi").select(*holding.columns)).join(terms.union(elsewhere), "version", "left")
    return judged.select("doc", "base", F.coalesce("terms", none).alias("terms")).union(
        others.join(met, "version", "left_anti").select("doc", "base", none.alias("terms")))


def find_personal_data(docs: DataFrame, share: float = 0.9, text: str = "text") -> DataFrame:
    """``doc_id``, ``base`` and ``terms`` of every document.

    ``base`` lists the identifiers, ``terms`` all places of the words that disclose
    at least ``share`` of the information of an identifier in this or another text, both as
    ``(kind, start, end, value)`` in code points.  A null text has neither.  Exact
    copies count as one text, so they neither add evidence nor hide it.  Rows
    with a null or repeated doc_id are judged by their own text.
    """
    return with_spans(docs, ["doc_id"], share, text).select("doc.doc_id", "base", "terms")


def listed(spans: str) -> Column:
    """The spans as ``kind:start:end``, joined by commas."""
    return F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def remove_personal_data(docs: DataFrame, share: float = 0.9, text: str = "text") -> DataFrame:
    """``docs`` with every identifier in the column ``text`` replaced by its kind in brackets.

    Disclosing words are generalised to ``[NUMBER]`` or ``[NAME]`` if they hold a
    digit or begin with a capital, and removed otherwise.  Texts without personal
    data, null ones included, stay as they are, and so do all other columns.
    Rows with a null or repeated doc_id are cleaned like any other.
    """
    label = r"""case when s.kind <> 'term' then concat('[', upper(s.kind), ']') when s.value rlike '\\p{N}' then '[NUMBER]'
        when s.value rlike '^\\p{Lu}' then '[NAME]' else '' end"""
    old = f"doc.`{text}`"
    clean = F.expr(f"""aggregate(array_sort(transform(concat(base, terms), s -> named_struct('start', s.start, 'end', s.end, 'label', {label}))),
        named_struct('at', 0L, 'out', ''),
        (a, s) -> if(s.start < a.at, named_struct('at', greatest(a.at, s.end), 'out', a.out), named_struct('at', s.end,
            'out', concat(a.out, substring({old}, a.at + 1, s.start - a.at), s.label))),
        a -> concat(a.out, substring({old}, a.at + 1)))""")
    new = F.when(F.size("base") + F.size("terms") > 0, clean).otherwise(F.expr(old)).alias(text)
    return with_spans(docs, docs.columns, share, text).select(*(new if c == text else F.col(f"doc.`{c}`") for c in docs.columns))
