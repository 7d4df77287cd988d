"""Personal data replaced by surrogates of the same type.

Every detected entity gets a stand-in drawn from a keyed digest: numbers keep
their format, addresses stay addresses, and names keep their titles, number of
words and script.  An entity has one surrogate everywhere, however it is
written, so texts still refer to the same person: phone numbers go by their
national part, and each word of a name by itself.  A name is known by a title
or a common first name; from then on its words count wherever the text repeats
them.  Surrogates are checked across the corpus: where two entities would share
one, all but the first draw again, until every entity has its own.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from mailspark.functions.stopwords import ENGLISH_STOP_WORDS
from mailspark.sources import fs

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
# Kinds of personal data besides names, tried in this order at each place.
PATTERNS = {
    "iban": r"(?<!\w)[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)",
    "long ip": r"(?<![\w:.])(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\w:])",
    "email": r"(?<![\w.%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": rf"(?<![\w.]){_OCTET}(?:\.{_OCTET}){{3}}(?![\w]|\.[0-9])",
    "international phone": r"(?<![\w+])(?:\+|00(?=[1-9]))[0-9](?:[ ()./-]{0,3}[0-9]){7,14}(?![0-9])",
    "phone": r"(?<![\w+])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9])",
    # With the leading zero of a national number; dates look alike.
    "national phone": r"(?<![\w+.,:/-])(?![0-9]{2}([./-])[0-9]{2}\1[0-9]{4})\(?0[1-9](?:[ ()./-]{0,2}[0-9]){7,10}(?![0-9])",
    "card": r"(?<![\w.-])[0-9]{4}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?:\1[0-9]{3})?(?![\w-])",
    "short card": r"(?<![\w.-])3[0-9]{3}([ -]?)[0-9]{6}\1[0-9]{4,5}(?![\w-])",
    "ssn": r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
}
# Each pattern has one group at most, which needs a name of its own here.
NUMBERS = "|".join(re.sub(r"\((\[[^]]+\]\??)\)", rf"(?<sep{i}>\1)", p).replace(r"\1", rf"\k<sep{i}>") for i, p in enumerate(PATTERNS.values()))
# Country codes of phone numbers.
_COUNTRY = r"(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[2-9][0-9]{2})"

TITLES = (
    "Mr Mister Sir Lord Mrs Ms Miss Mx Madam Lady Dr Doctor Prof Professor Rev Reverend Judge Senator Herr Herrn Frau Fräulein "
    "Monsieur Madame Mademoiselle Mme Mlle Señor Señora Señorita Sr Sra Don Doña Signor Signora Господин Госпожа Κύριος Κυρία"
).split()
# Common first names, by gender.
GIVEN_NAMES = {
    "m": (
        "Aaron Adam Adrian Ahmed Alan Albert Alejandro Alexander Ali Andreas Andrew Anthony Antonio Arthur Benjamin Bernard Bernd Bill Bob Brian Bruce Bruno "
        "Carl Carlos Charles Christian Christopher Claude Daniel David Dennis Diego Dieter Donald Douglas Edward Eric Ernst Fernando Francisco François Frank Franz Fred "
        "Friedrich Gary George Gerald Gerhard Greg Gregory Guillaume Günter Hans Harold Harry Heinrich Helmut Henri Henry Hugo Ian Ibrahim Jack Jacob Jacques James Jan Jason Javier "
        "Jeff Jeffrey Jerry Jim Joe Johann John Jonathan Jorge Joseph José Joshua Juan Jürgen Karl Keith Ken Kenneth Kevin Klaus Larry Lars Laurent Louis Luca Luis Manuel "
        "Marc Marco Mario Mark Markus Martin Matthew Michael Michel Miguel Mike Mohamed Mohammed Muhammad Nicolas Nicholas Nick Olivier Omar Oscar Otto Pablo Patrick Paul Pedro Peter "
        "Philip Philippe Pierre Rafael Ralph Raymond Richard Robert Roger Ronald Ryan Samuel Scott Sebastian Sergio Simon Stefan Stephen Steve Steven Thomas Tim Timothy Tom Tony "
        "Uwe Victor Vincent Walter Werner William Wolfgang Алексей Александр Андрей Антон Борис Владимир Дмитрий Иван Михаил Николай Олег Павел Сергей Γιώργος Γιάννης Δημήτρης Κώστας Νίκος Πέτρος"
    ).split(),
    "f": (
        "Alice Amanda Amy Ana Angela Anita Ann Anna Anne Barbara Beatriz Betty Birgit Brigitte Camille Carla Carmen Carol Caroline Catherine Cécile Chantal Charlotte Christina "
        "Christine Claire Claudia Cristina Cynthia Deborah Diana Diane Donna Dorothy Elena Elizabeth Emily Emma Erika Eva Fatima Françoise Gabriele Hannah Heather Heike Helen Helga "
        "Ingrid Irene Isabel Isabelle Jane Janet Jennifer Jessica Joan Joanna Judith Julia Julie Karen Karin Katherine Kathleen Laura Lauren Linda Lisa Lucía Lucy Margaret "
        "Maria María Marie Marta Martha Martina Mary Megan Melissa Michelle Monica Monika Monique Nadia Nancy Nathalie Nicole Olga Olivia Pamela Patricia Petra Rachel Rebecca Renate Rosa "
        "Ruth Sabine Samantha Sandra Sara Sarah Sharon Silvia Sofia Sophie Stephanie Susan Susanne Sylvie Teresa Theresa Ursula Valérie Vanessa Vera Victoria "
        "Анна Вера Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Άννα Ελένη Κατερίνα Μαρία Σοφία"
    ).split(),
    # Borne by all; a stand-in fits any title.
    "n": "Alex Andrea Chris Jean Kelly Kim Robin Sasha".split(),
}
# Words that follow a first name which is also a common word, as in "Bill To" or "Mark Your Calendar", without being a family name.
NO_FAMILY_NAMES = sorted({*ENGLISH_STOP_WORDS, *"account address amount balance calendar copy cycle date details due id information name number paid payment period reference status total type".split()})
# A word of a name, such as Smith, O'Brien or McDonald, and what may stand before a family name.
_WORD = r"\p{Lu}(?:['’]\p{Lu})?[\p{Ll}\p{M}]+(?:\p{Lu}[\p{Ll}\p{M}]+)?"
_EDGE, _END = r"(?<![\p{L}\p{M}\p{N}_])", r"(?![\p{L}\p{M}\p{N}_])"
_NAME = rf"(?:\p{{Lu}}\. ?)*+(?:(?:van|von|der|den|de|del|di|da|du|ter) )*+{_WORD}(?:-{_WORD})*+{_END}"


def _any_of(words: list[str]) -> str:
    """A pattern for any of the words that looks at the first letter once."""
    return "(?:" + "|".join(f"{a}(?:{'|'.join(w[1:] for w in words if w[0] == a)})" for a in sorted({w[0] for w in words})) + f"){_END}"


_TITLE, _GIVEN = _any_of(TITLES), _any_of([name for names in GIVEN_NAMES.values() for name in names])
_ORDINARY = _any_of([w.capitalize() for w in NO_FAMILY_NAMES if w.isalpha()])
FULL_NAME = rf"{_EDGE}(?=\p{{Lu}})(?:(?:{_TITLE}\.?\s{{1,2}})++(?:{_GIVEN}[ -])*{_NAME}(?: {_NAME})?|(?:{_GIVEN}[ -])+(?!{_ORDINARY}){_NAME})"
# First names by script and gender, and syllables of family names by script.
FIRST_NAMES = {
    "latin": {"m": ("Adam", "Bruno", "Carl", "David", "Felix", "Hugo", "Leon", "Oscar"), "f": ("Alma", "Bella", "Clara", "Diana", "Emma", "Laura", "Nora", "Vera"), "n": ("Alexis", "Jamie", "Luca", "Robin", "Sasha", "Toni")},
    "cyrillic": {"m": ("Антон", "Борис", "Глеб", "Иван"), "f": ("Анна", "Вера", "Мария", "Ольга"), "n": ("Женя", "Саша")},
    "greek": {"m": ("Γιώργος", "Νίκος", "Πέτρος", "Σπύρος"), "f": ("Άννα", "Ελένη", "Μαρία", "Σοφία"), "n": ("Αλέξης",)},
}
SYLLABLES = {
    "latin": ("bar", "den", "fal", "gor", "hal", "kin", "lor", "mar", "nel", "ros", "sten", "tor", "val", "wen", "zim", "dor"),
    "cyrillic": ("бар", "вол", "гор", "дем", "зим", "кор", "лан", "мир", "нов", "пет", "род", "сав", "тар", "фед", "хол", "яр"),
    "greek": ("βαρ", "γαλ", "δημ", "καρ", "λαμ", "μαν", "νικ", "παπ", "ραλ", "σαν", "ταλ", "φωτ", "χαρ", "ζαχ", "μιχ", "πετ"),
}


def _digits(found: Column) -> Column:
    return F.regexp_replace(found, "[^0-9]", "")


def _pattern(text: Column) -> Column:
    """What to replace in a text: numbers and addresses, and each word of the names that it gives in full."""
    words = F.flatten(F.transform(F.regexp_extract_all(text, F.lit(FULL_NAME), F.lit(0)), lambda name: F.regexp_extract_all(name, F.lit(_WORD), F.lit(0))))
    # What the text also writes in lower case is an ordinary word there.
    plain = F.split(F.regexp_replace(text, r"[^\p{L}\p{M}'’]+", " "), " ")
    words = F.array_except(F.array_distinct(words), _one_of(TITLES))
    words = F.when(F.size(words) > 0, F.filter(words, lambda w: ~F.array_contains(plain, F.lower(w)))).otherwise(words)
    either = F.array_join(F.concat(words, F.transform(words, F.upper)), "|")
    return F.when(either == "", NUMBERS).otherwise(F.concat(F.lit(f"{NUMBERS}|{_EDGE}(?:"), either, F.lit(f"){_END}")))


def _kind(found: Column) -> Column:
    """The kind of a match, told from its own characters."""
    return (
        F.when(found.contains("@"), "email").when(found.rlike("^[A-Z]{2}[0-9]{2}"), "iban").when(found.rlike("^[0-9A-Fa-f]{1,4}:"), "long ip").when(found.rlike(r"^\p{L}"), "name").when(found.rlike(r"^[0-9]+(\.[0-9]+){3}$") & found.rlike(rf"^{_OCTET}(\.{_OCTET}){{3}}$"), "ip")
        .when(found.rlike("^[0-9]{3}-[0-9]{2}-[0-9]{4}$"), "ssn").when((F.length(_digits(found)) >= 14) & found.rlike("^[1-9]"), "card").otherwise("phone")
    )


def _canonical(kind: Column, found: Column) -> Column:
    """What all ways to write an entity have in common; of a phone number the national part."""
    digits = _digits(found)
    abroad = F.regexp_replace(digits, f"^(?:00)?{_COUNTRY}0?", "")
    phone = F.when(found.rlike(r"^(?:\+|00)"), abroad).otherwise(F.regexp_replace(digits, "^0", ""))
    return F.when(kind == "phone", phone).when(kind.isin("card", "ssn", "iban"), digits).when(kind.isin("email", "name", "long ip"), F.lower(found)).otherwise(found)


def _one_of(words: tuple[str, ...] | list[str]) -> Column:
    return F.split(F.lit(" ".join(words)), " ")


def _pick(options: Column, digest: Column, at: int | Column) -> Column:
    """One of the options, by two hex digits of the digest."""
    number = F.conv(F.substr(digest, F.lit(at), F.lit(2)), 16, 10).cast("int")
    return F.element_at(options, F.pmod(number, F.size(options)) + 1)


def surrogate(kind: Column, entity: Column, digest: Column, attempt: Column) -> Column:
    """The stand-in that a hex digest of 64 digits gives for a canonical entity.

    Names and mail addresses grow with each attempt, so they never run out.
    """
    number = lambda at: F.conv(F.substring(digest, at, 4), 16, 10).cast("int")
    stream = F.translate(digest, "abcdef", "246813")
    # The card issuer's digit stays.
    keep = F.when(kind == "card", 1).otherwise(0)
    digits = F.concat(F.substr(entity, F.lit(1), keep), F.substr(stream, F.lit(1), F.length(entity) - keep))
    # Private addresses first, then any.
    ip = F.concat_ws(".", F.when(attempt < 8, 10).otherwise(F.pmod(number(13), F.lit(256))), *(F.pmod(number(at), F.lit(256)) for at in (1, 5, 9)))
    script = lambda of: F.when(entity.rlike(r"\p{IsGreek}$"), of("greek")).when(entity.rlike(r"\p{IsCyrillic}$"), of("cyrillic")).otherwise(of("latin"))
    given = lambda g: F.array_contains(_one_of([n.lower() for n in GIVEN_NAMES[g]]), entity)
    first_names = F.when(given("f"), script(lambda s: _one_of(FIRST_NAMES[s]["f"]))).when(given("m"), script(lambda s: _one_of(FIRST_NAMES[s]["m"]))).when(given("n"), script(lambda s: _one_of(FIRST_NAMES[s]["n"])))
    first = F.coalesce(_pick(first_names, digest, 1), F.lit(""))
    count = F.least(attempt + F.when(given("f") | given("m") | given("n"), 0).otherwise(3), F.lit(30))
    rest = F.transform(F.slice(F.sequence(F.lit(1), F.lit(30)), F.lit(1), count), lambda i: _pick(script(lambda s: _one_of(SYLLABLES[s])), digest, 2 * i + 1))
    names = F.lower(F.concat(first, F.array_join(rest, "")))
    local = F.lower(_pick(_one_of(FIRST_NAMES["latin"]["f"] + FIRST_NAMES["latin"]["m"]), digest, 1))
    email = F.concat(local, F.lit("."), F.substr(stream, F.lit(11), attempt + 8), F.lit("@example.org"))
    long_ip = F.concat(F.lit("fd"), F.substring(digest, 1, 2), *(F.concat(F.lit(":"), F.substring(digest, at, 4)) for at in range(3, 31, 4)))
    return F.when(kind == "email", email).when(kind == "ip", ip).when(kind == "long ip", long_ip).when(kind == "name", names).otherwise(digits)


def assign_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind, entity, stand_in``: one distinct surrogate for each distinct entity.

    Draws depend on the key and the entity alone.  Of entities that draw the
    same, or what is itself an entity, the smallest keeps it and the others
    draw again with the next number.
    """
    known = entities.select("kind", "entity").distinct()
    drawn = fs.written(known.withColumn("attempt", F.lit(0)), "surrogate-draws")
    while True:
        digest = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", "attempt", F.sha2(F.concat_ws("|", F.lit(key), "entity"), 256)), 256)
        named = drawn.withColumn("stand_in", surrogate(F.col("kind"), F.col("entity"), digest, F.col("attempt")))
        place = F.row_number().over(W.partitionBy("kind", "stand_in").orderBy("attempt", "entity"))
        taken = known.select("kind", F.col("entity").alias("stand_in"), F.lit(True).alias("real"))
        checked = named.withColumn("place", place).join(taken, ["kind", "stand_in"], "left")
        again = (F.col("place") > 1) | F.coalesce("real", F.lit(False))
        drawn = fs.written(checked.select("kind", "entity", (F.col("attempt") + again.cast("int")).alias("attempt"), "stand_in", again.alias("again")), "surrogate-draws")
        if not drawn.where("again").limit(1).count():
            return drawn.select("kind", "entity", "stand_in")
        drawn = drawn.select("kind", "entity", "attempt")


def _written_like(found: Column, kind: Column, stand_in: Column) -> Column:
    """A stand-in with the separators, the country code or the capitals of the text it replaces."""
    stays = F.length(_digits(found)) - F.length(stand_in)
    number_at = lambda i: F.length(_digits(F.substr(found, F.lit(1), i + 1))) - stays
    spaced = F.transform(F.split(found, ""), lambda c, i: F.when(c.rlike("[0-9]") & (number_at(i) > 0), F.substr(stand_in, number_at(i), F.lit(1))).otherwise(c))
    name = F.when(found == F.upper(found), F.upper(stand_in)).otherwise(F.initcap(stand_in))
    return F.when(kind.isin("phone", "card", "ssn", "iban"), F.array_join(spaced, "")).when(kind == "name", name).otherwise(stand_in)


def replace_personal_data(docs: DataFrame, key: str) -> DataFrame:
    """``doc_id, text, n_replaced`` for every row, with surrogates for all personal data.

    The same ``key`` gives the same surrogates for the same corpus.  A null
    text stays null; texts without personal data stay as they are.  Each word
    of a name counts as replaced.  Only ``doc_id`` and ``text`` are read; rows
    that repeat a ``doc_id`` are replaced each.
    """
    text = F.col("text")
    found = docs.where(text.rlike(f"{NUMBERS}|{FULL_NAME}")).select(F.xxhash64("doc_id", "text").alias("row"), F.posexplode(F.regexp_extract_all(text, _pattern(text), F.lit(0))).alias("at", "found"))
    found = found.distinct().withColumn("kind", _kind(F.col("found")))
    found = fs.written(found.withColumn("entity", _canonical(F.col("kind"), F.col("found"))), "personal-data")
    named = found.join(assign_surrogates(found, key), ["kind", "entity"])
    named = named.withColumn("new", _written_like(F.col("found"), F.col("kind"), F.col("stand_in")))
    per_text = named.groupBy("row").agg(F.transform(F.sort_array(F.collect_list(F.struct("at", "new"))), lambda s: s["new"]).alias("new"))
    parts = F.zip_with(F.split(text, _pattern(text), -1), "new", lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
    return docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row")).join(per_text, "row", "left").select(
        "doc_id", F.when(F.col("new").isNull(), text).otherwise(F.array_join(parts, "")).alias("text"), F.coalesce(F.size("new"), F.lit(0)).alias("n_replaced")
    )
