"""Personal data replaced by surrogates that keep its type, format, gender and script.

Everything runs as Spark column expressions. The distinct entities of the whole
table form a small table of their own. Each gets a surrogate derived from a secret
key, so one entity has one surrogate in every document. Surrogates that meet each
other or a real entity are derived again until all are distinct. Documents without
personal data are passed through without a shuffle.

Found are e-mail addresses, telephone numbers, IPv4 addresses, payment cards with
a valid check digit, values assigned to a credential's name, and names after a
title such as "Mrs" or "Herr". The parts of such a name are also replaced wherever
else the same text mentions them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.llm.store import stored

_MALE = "Mr|Herr|Señor|Monsieur|Господин"
_FEMALE = "Mrs|Ms|Miss|Frau|Señora|Madame|Mme|Госпожа"
_TITLE = rf"(?:{_MALE}|{_FEMALE})\.? "
_SECRET_SIGN = r"""[=:]\s{0,3}["']?"""

EMAIL = r"\b[\w.%+-]{1,64}+@[A-Za-z0-9](?:[A-Za-z0-9.-]{0,251}[A-Za-z0-9])?\.[A-Za-z]{2,24}"
PHONE = r"(?<![\w+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3}[ .-]\d{4}(?![\w-])"
#: Telephone numbers in a row of numbers: international ones, then national ones of
#: the United States, Germany, France, Russia and Spain. Ten digits in a row count too.
PHONE_IN_NUMBERS = "(?:" + "|".join((
    r"(?<!\d)\+(?:[17](?:[ ./()-]{0,2}\d){10}|3[34](?:[ ./()-]{0,2}\d){9}|[1-9](?:[ ./()-]{0,2}\d){7,14})(?!\d)",
    r"(?<!\d)" + PHONE.removeprefix(r"(?<![\w+])"),
    r"\(\d{2,5}\) ?\d(?:[ .-]?\d){5,8}(?!\d)",
    r"(?<!\d)0[1-9](?<gap>[ .-])\d{2}(?:\k<gap>\d{2}){3}(?!\d)",
    r"(?<!\d|\d[.,])0[1-9]\d{1,3}[ /.-]?\d(?:[ -]?\d){4,7}(?!\d|\.\d)",
    r"(?<!\d|\d[.,])8[ -]?\(?\d{3}\)?[ -]?\d{3}[ -]?\d{2}[ -]?\d{2}(?!\d|\.\d)",
    r"(?<!\d|\d[.,])[679]\d{2}(?:(?:[ -]\d{3}){2}|[ -]\d{3}(?:[ -]\d{2}){3}|(?:[ -]\d{2}){3})(?!\d|\.\d)",
    r"(?<!\d|\d[.,])1?[2-9]\d{9}(?!\d|\.\d)",
)) + ")"
ADDRESS = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
#: Numbers in a row, with at least nine digits. What they hold is told apart afterwards.
_GROUP = r"[+(]{0,2}\d++\)?(?!-?[^\W\d])"
NUMBERS = rf"(?<!\w|\w-)(?=[+(]{{0,2}}\d(?:\)?[ .,/-]?[+(]{{0,2}}\d){{8}}){_GROUP}(?:[ .,/-]?{_GROUP})*+"
#: Usual ways to write a card number, then any grouping by three digits and more.
CARDS = (r"\d{4}(?:[ -]\d{4}){3}", r"\d{8}[ -]\d{8}", r"\d{4}(?:[ -]\d{4}){3}[ -]\d{3}", r"\d{4}[ -]\d{6}[ -]\d{4,5}", r"\d{13,19}")
GROUPED_CARDS = tuple(rf"(?=\d{{3}})\d(?:(?:[ -](?=\d{{3}}))?\d){{{n - 1}}}" for n in range(19, 12, -1))
#: A secret runs to its closing quote or to white space, without closing punctuation.
#: Masks such as "********" hold nothing to replace.
SECRET = (rf"""{_SECRET_SIGN}(?<=(?i:token|secret|password|api[_-]?key)["']?\s{{0,3}}{_SECRET_SIGN})"""
          r"""(?=[^\s"']{8})(?=(?:[^\s"'A-Za-z0-9]*+[A-Za-z0-9]){4})[^\s"']*[^\s"'.,;:!?)\]}]""")
_NAME_PART = r"\p{Lu}(?:\.(?= ?\p{Lu})|(?:['’]\p{Lu})?\p{L}+(?:['’-]\p{Lu}\p{L}+)*+)"
#: Words and what is between them, to find names that are mentioned again.
_WORD = r"\p{L}['’]\p{Lu}\p{L}+|\p{L}+|[^\p{L}]+"
_PARTICLE = "(?:von|van|der|den|de|del|la|le|di|du|zu) "
NAME = rf"(?<!\p{{L}}){_TITLE}{_NAME_PART}(?: (?:{_PARTICLE}){{0,3}}{_NAME_PART})*+"
#: One look at the next character spares most positions the alternatives.
WITHOUT_EMAIL = rf"(?=[\d+(=:MHSFГ])(?:{NUMBERS}|{PHONE}|{ADDRESS}|{SECRET}|{NAME})"
WITH_EMAIL = rf"{EMAIL}|{WITHOUT_EMAIL}"

#: Name parts, by script: sixteen syllables, then endings by kind of name.
_SYLLABLES = {
    "latin": "ba be da do fa ka ke la le ma mi na ni ra ro ta".split(),
    "cyrillic": "ба бе да до фа ка ке ла ле ма ми на ни ра ро та".split(),
}
_ENDINGS = {
    ("latin", "male"): "n r s rt".split(),
    ("latin", "female"): "lia nna ra tte".split(),
    ("latin", "family"): "ner rson lard ndez".split(),
    ("cyrillic", "male"): "н р м слав".split(),
    ("cyrillic", "female"): "лия нна ра на".split(),
    ("cyrillic", "family"): "нов рин лев дин".split(),
}
MAX_ATTEMPTS = 64


def _part(kind: Column | str, value: Column) -> Column:
    return F.struct((F.lit(kind) if isinstance(kind, str) else kind).alias("kind"), value.alias("value"))


def _number_parts(span: Column) -> Column:
    """The addresses, cards and telephone numbers in a row of numbers, and what is between them.

    Each find is put between a letter and a semicolon, which rows of numbers do not
    hold. A find inside an earlier one does not count.
    """
    free = r"(?![^A-Z;]{0,64};)"  # no find is longer than that

    def with_cards(marked: Column, layouts: tuple[str, ...]) -> Column:
        every = F.flatten(F.array(*[F.regexp_extract_all(marked, F.lit(rf"(?<![\d+])(?=({layout})(?!\d))"), F.lit(1))
                                    for layout in layouts]))
        valid = F.filter(every, lambda card: F.call_function("luhn_check", F.regexp_replace(card, "[^0-9]", "")))
        return F.aggregate(valid, marked, lambda text, card: F.regexp_replace(
            text, F.concat(F.lit(r"(?<![\d+])"), card, F.lit(r"(?!\d)" + free)), F.lit("C$0;")))

    marked = with_cards(F.regexp_replace(span, ADDRESS, "A$0;"), CARDS)
    marked = with_cards(F.regexp_replace(marked, PHONE_IN_NUMBERS + free, "P$0;"), GROUPED_CARDS)
    # A whole row that passes the check is a card in any grouping.
    digits = F.regexp_replace(span, "[^0-9]", "")
    whole = span.rlike(r"^\d(?:[ -]?\d){12,18}$") & (marked == span) & F.call_function("luhn_check", digits)
    marked = F.when(whole, F.concat(F.lit("C"), span, F.lit(";"))).otherwise(marked)
    kind = lambda found: (F.when(found.startswith("C"), "card").when(found.startswith("P"), "phone")
                          .when(found.startswith("A"), "address").otherwise("none"))
    return F.transform(F.regexp_extract_all(marked, F.lit("[A-Z][^;]*;|[^A-Z]+"), F.lit(0)),
                       lambda found: _part(kind(found), F.regexp_replace(found, "[A-Z;]", "")))


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often ``use`` reads it."""
    return F.transform(F.array(value), use)[0]


def _name_parts(span: Column) -> Column:
    """The title, then each name; what follows the last space is the family name."""
    title = F.regexp_extract(span, "^" + _TITLE, 0)
    gender = F.when(span.rlike(rf"^(?:{_MALE})\b"), "male").otherwise("female")

    def name_part(name: Column, is_last: Column, gender: Column) -> Column:
        return _part(F.when(~name.rlike(r"^\p{Lu}"), "none").when(is_last, "family").otherwise(gender), name)

    def names(given: Column) -> Column:
        cut = F.transform(given["pieces"], lambda piece, at: F.transform(
            F.regexp_extract_all(piece, F.lit("-|[^-]+"), F.lit(0)),
            lambda name: name_part(name, at == given["last"], given["gender"])))
        return F.flatten(F.transform(cut, lambda own, at: F.when(at == 0, own).otherwise(
            F.concat(F.array(_part("none", F.lit(" "))), own))))

    pieces = F.split(F.regexp_replace(span, "^" + _TITLE, ""), " ")
    given = _once(pieces, lambda p: F.struct(p.alias("pieces"), (F.size(p) - 1).alias("last"), gender.alias("gender")))
    return F.concat(F.array(_part("none", title)), _once(given, names))


def _parts(span: Column) -> Column:
    """A found span cut into an array of (kind, value), in order. Kind "none" stays as it is."""
    sign = F.regexp_extract(span, "^" + _SECRET_SIGN, 0)
    return (
        F.when(span.rlike("^" + _TITLE), _name_parts(span))
        .when(sign != "", F.array(_part("none", sign), _part("secret", F.regexp_replace(span, "^" + _SECRET_SIGN, ""))))
        .when(span.contains("@"), F.array(_part("email", span)))
        .otherwise(_number_parts(span))
    )


def _refilled(value: Column, noise: Column) -> Column:
    """``value`` with digits and letters drawn anew from hexadecimal ``noise``; the rest stays.

    Letters stay within a to f, so that a hexadecimal value remains one.
    """
    digits = F.translate(noise, "abcdef", "270618")
    letters = F.translate(noise, "0123456789", "fadbecbfda")

    def drawn(char: Column, at: Column) -> Column:
        place = at % 64 + 1
        letter = F.substr(letters, place, F.lit(1))
        return (F.when(char.between("0", "9"), F.substr(digits, place, F.lit(1)))
                .when(char.between("a", "z"), letter)
                .when(char.between("A", "Z"), F.upper(letter)).otherwise(char))

    return F.array_join(F.transform(F.split(value, ""), drawn), "")


def _surrogate(kind: Column, value: Column, attempt: Column, key: str) -> Column:
    """The replacement of an entity: the same for the same key, kind, value and attempt."""
    noise = F.sha2(F.concat_ws("\x1f", F.lit(key), kind, value, attempt.cast("string")), 256)

    def nibble(at: int) -> Column:
        return F.conv(F.substr(noise, F.lit(at), F.lit(1)), 16, 10).cast("int")

    def name(script: str, ending: str) -> Column:
        parts = F.array(*map(F.lit, _SYLLABLES[script]))
        ends = F.array(*map(F.lit, _ENDINGS[script, ending]))
        # Every further attempt adds a syllable, so names never run out.
        count = F.least(F.lit(3) + attempt, F.lit(60))
        syllables = F.transform(F.sequence(F.lit(2), count + 1), lambda i: parts[
            F.conv(F.substr(noise, i, F.lit(1)), 16, 10).cast("int")])
        # Cyrillic family names of women end in the same letter as the real one.
        last = F.when((kind == "family") & value.rlike("[ва]а$|ина$"), "а").otherwise("") if script == "cyrillic" else F.lit("")
        return F.initcap(F.concat(F.array_join(syllables, ""), ends[nibble(1) % 4], last))

    cyrillic = value.rlike(r"^\p{IsCyrillic}")
    names = F.lit(None).cast("string")
    for ending in ("male", "female", "family"):
        names = F.when(kind == ending, F.when(cyrillic, name("cyrillic", ending)).otherwise(name("latin", ending))).otherwise(names)
    domain = F.lower(F.substring_index(value, "@", -1))
    host = _refilled(F.lit("aaaaaaaa"), F.sha2(F.concat_ws("\x1f", F.lit(key), domain), 256))
    octets = [(F.conv(F.substr(noise, F.lit(i), F.lit(2)), 16, 10).cast("int") % 254 + 1).cast("string") for i in (1, 3, 5, 7)]
    country = F.regexp_extract(value, r"^\+\d{1,3}", 0)
    body = F.concat(F.substr(value, F.lit(1), F.lit(1)), _refilled(F.substr(value, F.lit(2), F.length(value) - 2), noise))
    check = F.filter(F.array(*[F.lit(str(d)) for d in range(10)]),
                     lambda d: F.call_function("luhn_check", F.concat(F.regexp_replace(body, "[^0-9]", ""), d)))[0]
    return (
        F.when(kind == "email", F.concat(_refilled(F.substring_index(value, "@", 1), noise), F.lit("@"), host, F.lit(".example.com")))
        .when(kind == "address", F.concat_ws(".", *octets))
        .when(kind == "phone", F.concat(country, _refilled(F.substr(value, F.length(country) + 1), noise)))
        .when(kind == "card", F.concat(body, check))
        .when(kind == "secret", _refilled(value, noise))
        .otherwise(names)
    )


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """A surrogate for every row of ``entities`` (distinct ``kind`` and ``value``).

    No two values share a surrogate and none equals a real value: those that do
    are derived again, the earlier one keeping its surrogate. Raises RuntimeError
    if a format has no free values left.
    """
    columns = ["kind", "value", "attempt"]
    derived = lambda df: df.select(*columns, _surrogate(F.col("kind"), F.col("value"), F.col("attempt"), key).alias("surrogate"))
    table = stored(derived(entities.select("kind", "value", F.lit(0).alias("attempt"))), "surrogates")
    for _ in range(MAX_ATTEMPTS):
        owner = table.groupBy("surrogate").agg(F.min(F.struct("attempt", "value", "kind")).alias("owner"))
        real = entities.select(F.col("value").alias("surrogate"), F.lit(True).alias("real")).distinct()
        judged = stored(
            table.join(owner, "surrogate").join(real, "surrogate", "left").select(
                *columns, "surrogate",
                (F.col("real").isNotNull() | (F.col("owner") != F.struct("attempt", "value", "kind"))).alias("clash")),
            "surrogates")
        if judged.filter("clash").isEmpty():
            return judged.select("kind", "value", "surrogate")
        again = derived(judged.filter("clash").withColumn("attempt", F.col("attempt") + 1))
        table = stored(judged.filter("not clash").select(*columns, "surrogate").unionByName(again), "surrogates")
    raise RuntimeError("no unused surrogates are left for some format")


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with every personal datum in ``text_col`` replaced; rows and columns stay the same.

    Whole texts are searched. The same datum gets the same surrogate in all rows;
    another ``key`` gives other surrogates. Null and empty texts pass unchanged, as
    do digit runs that fail a card's check digit. Other columns may have any names.
    """
    text = F.col(text_col)

    def searched(search, text: Column = text) -> Column:
        """Only texts with an @ pay for the search of addresses."""
        return F.when(text.contains("@"), search(WITH_EMAIL)).otherwise(search(WITHOUT_EMAIL))

    spans = searched(lambda pattern: F.regexp_extract_all(text, F.lit(pattern), F.lit(0)))
    # Rows made from a long span or list carry its digest instead, so that they stay small.
    digest = F.md5(F.array_join("spans", "\x1f")).alias("list")
    lists = stored(docs.select(spans.alias("spans")).filter("size(spans) > 0").select("spans", digest).dropDuplicates(["list"]), "found-spans")
    placed = stored(lists.select("list", F.posexplode("spans").alias("at", "text")).select("list", "at", F.md5("text").alias("span"), "text"),
                    "placed-spans")
    distinct = placed.groupBy("span").agg(F.first("text").alias("text"))
    parts = distinct.select("span", F.posexplode(_parts(F.col("text"))).alias("at", "part")).select("span", "at", "part.*")
    parts = stored(parts, "found-entities")
    table = surrogate_table(parts.filter("kind <> 'none'").select("kind", "value").distinct(), key)
    replaced = (
        parts.join(table, ["kind", "value"], "left")
        .groupBy("span").agg(F.array_sort(F.collect_list(F.struct("at", F.coalesce("surrogate", "value").alias("new")))).alias("news"))
        .select("span", F.array_join(F.col("news.new"), "").alias("new"))
    )
    replaced = stored(replaced, "replaced-spans")
    news = (
        placed.select("list", "at", "span").join(replaced, "span")
        .groupBy("list").agg(F.array_sort(F.collect_list(F.struct("at", "new"))).alias("news"))
    )
    # A name that is both a given and a family name is mentioned again as the latter.
    named = parts.filter("kind in ('male', 'female', 'family') and length(value) > 1")
    names = named.select("span", "kind", "value").distinct().join(table, ["kind", "value"])
    names = placed.select("list", "span").distinct().join(names, "span")
    names = names.groupBy("list", "value").agg(F.min(F.struct(F.col("kind") != "family", "surrogate"))["surrogate"].alias("surrogate"))
    names = names.groupBy("list").agg(F.map_from_entries(F.collect_list(F.struct("value", "surrogate"))).alias("names"))
    news = stored(news.join(names, "list", "left").select("list", F.col("news.new").alias("news"), "names"), "replaced-lists")

    has_any = F.coalesce(searched(text.rlike), F.lit(False))
    found = docs.filter(has_any).select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"), spans.alias("spans"))
    hits = found.select("doc", digest).join(news, "list")

    def renamed(gap: Column) -> Column:
        """Text between finds, with later and earlier mentions of the names in them replaced."""
        mentions = F.transform(F.regexp_extract_all(gap, F.lit(_WORD), F.lit(0)), lambda w: F.coalesce(F.col("names")[w], w))
        return F.when(F.col("names").isNull(), gap).otherwise(F.array_join(mentions, ""))

    own = F.col("doc")[text_col]
    rebuilt = F.array_join(F.zip_with(searched(lambda pattern: F.split(own, pattern, -1), own), F.col("news"),
                                      lambda gap, new: F.concat(renamed(gap), F.coalesce(new, F.lit("")))), "")
    changed = hits.select(*[(rebuilt if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])
    return docs.filter(~has_any).unionByName(changed)
