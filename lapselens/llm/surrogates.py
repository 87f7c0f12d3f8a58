"""Replace personal data in texts with keyed surrogates of the same kind.

Found are e-mail addresses, phone numbers, card numbers, IP addresses and
names after a form of address.  Each different entity gets one surrogate in
the whole corpus, made from a secret key: the same person stays the same
person, and nobody can go back without the key.  Surrogates fit their place:
digits keep their grouping, cards a valid check digit, names the gender and
script of the original.

Surrogates are checked against each other and against the entities of the
corpus.  Where two would meet, one is drawn again until all are different.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapselens.llm.common import written
from lapselens.runtime import small_side

# Repeated groups end in "++" or "*+", which Java matches in a loop; others overflow the stack on long texts.
EMAIL = r"(?<![\p{L}\p{N}._+\-])[\p{L}\p{N}._+\-]++@[\p{L}\p{N}\-]+(?:\.[\p{L}\p{N}\-]+)++"
# Without + or brackets: three, three and four digits, or a leading zero and nine to twelve digits in groups.
NATIONAL = (r"(?<![\d.,/+\-])(?:1[ \-])?\d{3}(?:-\d{3}-|\.\d{3}\.| \d{3} )\d{4}(?![\-.]?\d)"
            r"|(?<![\d.,/+\-])(?=0[1-9](?:[ \-/.]?\d){7,10}(?![\-/.]?\d))0\d(?:\d{0,4}[ \-/]\d{3,8}(?:[ \-]\d{2,5})?|(?:[ .\-]\d{2}){4})(?![\-/.]?\d)")
PHONE = (r"(?:\+\d{1,3}[ \-]?)?\(\d{2,4}\)[ \-]?\d{3}[ \-]?\d{3,4}(?!\d)|\+\d{1,3}(?:[ \-]?\d{2,4}){3,4}(?!\d)|"
         + NATIONAL)
ADDRESS = r"(?<![\d.])(?:\d{1,3}\.){3}\d{1,3}(?!\.?\d)"
CARD = r"(?<!\d)(?:\d{4}(?:[ \-]?\d{4}){2}[ \-]?\d{1,7}|\d{4}[ \-]\d{6}[ \-]\d{5})(?!\d)"
# Forms of address by the script and gender of the names that follow them.
TITLES = {
    ("latin", "m"): "Mr|Mister|Sir|Herrn?|Monsieur|Señor|Sr|Signor",
    ("latin", "f"): "Mrs|Ms|Miss|Madam|Lady|Frau|Madame|Mme|Mademoiselle|Mlle|Señora|Señorita|Sra|Srta|Signora",
    ("latin", "any"): "Dr|Doctor|Doktor|Prof|Professor|Mx",
    ("cyrillic", "m"): "Господин|Г-н",
    ("cyrillic", "f"): "Госпожа|Г-жа",
}
FIRST_NAMES = {
    ("latin", "m"): ["Adam", "Bruno", "David", "Emil", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Paul", "Simon", "Victor"],
    ("latin", "f"): ["Alma", "Clara", "Diana", "Emma", "Flora", "Helena", "Julia", "Laura", "Maria", "Nora", "Olivia", "Vera"],
    ("latin", "any"): ["Alex", "Andrea", "Charlie", "Dominique", "Kim", "Robin", "Sam", "Sascha"],
    ("cyrillic", "m"): ["Антон", "Борис", "Виктор", "Григорий", "Иван", "Максим", "Олег", "Павел"],
    ("cyrillic", "f"): ["Анна", "Вера", "Дарья", "Елена", "Ирина", "Мария", "Ольга", "Софья"],
}
# Endings and 16 syllables, one for each hexadecimal digit, from which surnames are put together.
SURNAMES = {
    "latin": ("son", "ba be bo da do ga ka la lo ma mo na no ra ro ta".split()),
    "cyrillic": ("ко", "ба бе бо да до га ка ла ло ма мо на но ра ро та".split()),
}
TITLE = r"(?:(?:" + "|".join(TITLES.values()) + r")\.? )++"
# A name may have an apostrophe or hyphen, but a final 's is none of it.
NAME = r"\p{Lu}(?:['’](?!s(?!\p{L})))?\p{L}+(?:['’\-](?!s(?!\p{L}))\p{L}+)*+"
INITIALS = r"(?:\p{Lu}\. ?)*+"
PERSON = rf"(?<!\p{{L}}){TITLE}{INITIALS}{NAME}(?: {INITIALS}(?:(?:von|van|der|den|de|la|du|di|da|del) )*{NAME})?"
ENTITY = "|".join((EMAIL, PHONE, ADDRESS, CARD, PERSON))


def entities(text: Column) -> Column:
    """All entities of a text in order; none for null."""
    return F.coalesce(F.regexp_extract_all(text, F.lit(ENTITY), F.lit(0)), F.array().cast("array<string>"))


def kind_of(entity: Column) -> Column:
    """email, address, phone, card or person."""
    return (
        F.when(entity.contains("@"), "email").when(entity.rlike(r"^\p{L}"), "person")
        .when(entity.rlike(f"^(?:{ADDRESS})$"), "address").when(entity.rlike(r"^[+(]|^(?:\D*\d){1,12}\D*$"), "phone").otherwise("card")
    )


def identity(kind: Column, entity: Column) -> Column:
    """What two mentions of one entity share: digits whatever their grouping, letters whatever their case.

    Of a person's title only the gender counts, given by the first title of its kind.
    """
    digits = F.regexp_replace(entity, "[^0-9+]", "")
    form = F.coalesce(*[F.when(entity.rlike(f"(?iu)^(?:{titles})\\.? "), titles.split("|")[0].lower()) for titles in TITLES.values()])
    person = F.concat_ws(" ", form, F.lower(untitled(entity)))
    return F.when(kind.isin("phone", "card"), digits).when(kind == "person", person).otherwise(F.lower(entity))


def untitled(entity: Column) -> Column:
    """A person's name without forms of address."""
    return F.regexp_replace(entity, F.lit(f"(?iu)^{TITLE}"), F.lit(""))


def link_people(people: DataFrame) -> DataFrame:
    """``people`` with the ``name`` of a short mention taken from the one full name in its text that fits."""
    name, neutral = F.col("name"), [t.split("|")[0].lower() for (_, gender), t in TITLES.items() if gender == "any"]
    form, bare = F.substring_index(name, " ", 1), F.regexp_replace(name, r"^\S+ ", "")
    grouped = people.groupBy("_key", F.substring_index(name, " ", -1).alias("last")).agg(
        F.collect_set(F.struct("entity", form.alias("form"), bare.alias("bare"))).alias("all"))
    rows = grouped.select("_key", "last", "all", F.inline("all"))
    fits = F.filter("all", lambda x: (x["form"] == F.col("form")) | x["form"].isin(neutral) | F.col("form").isin(neutral))
    full = F.array_distinct(F.transform(F.filter(fits, lambda x: x["bare"].contains(" ")), lambda x: x["bare"]))
    rows = rows.withColumn("whole", F.when(~F.col("bare").contains(" ") & (F.size(full) == 1), F.get(full, F.lit(0))).otherwise(F.col("bare")))
    same = F.filter(fits, lambda x: x["bare"].isin(F.col("whole"), F.col("last")) & ~x["form"].isin(neutral))
    forms = F.array_distinct(F.transform(same, lambda x: x["form"]))
    form = F.when(F.col("form").isin(neutral) & (F.size(forms) == 1), F.get(forms, F.lit(0))).otherwise(F.col("form"))
    return rows.select("_key", "entity", F.lit("person").alias("kind"), F.concat_ws(" ", form, "whole").alias("name"))


def _digits(hexadecimal: Column) -> Column:
    """Thirty decimal digits from a long hexadecimal string."""
    return F.concat(*[F.substring(F.lpad(F.conv(F.substring(hexadecimal, 1 + 12 * i, 12), 16, 10), 15, "0"), 6, 10)
                      for i in range(3)])


def _check_digit(body: Column) -> Column:
    """The last digit of a card number whose other digits are ``body``."""
    def add(total: Column, i: Column) -> Column:
        digit = F.substring(F.reverse(body), i, F.lit(1)).cast("int")
        twice = F.when(i % 2 == 1, digit * 2).otherwise(digit)
        return total + F.when(twice > 9, twice - 9).otherwise(twice)

    total = F.aggregate(F.sequence(F.lit(1), F.char_length(body)), F.lit(0), add)
    return ((10 - total % 10) % 10).cast("string")


def surrogate_of(kind: Column, name: Column, attempt: Column, key: str) -> Column:
    """Surrogate of an entity's identity; another one for each ``attempt``."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, name, attempt.cast("string")), 256)
    digits, size = _digits(seed), F.char_length(name)
    letters = F.translate(F.substring(seed, 50, 8), "0123456789abcdef", "bcdfghjklmnprstv")
    email = F.concat(letters, F.lit("."), F.substring(digits, 1, 2), F.lit("@"),
                     F.element_at(F.array(*map(F.lit, ("example.com", "example.net", "example.org"))),
                                  F.substring(digits, 3, 3).cast("int") % 3 + 1))
    address = F.concat_ws(".", *[F.conv(F.substring(seed, 1 + 2 * i, 2), 16, 10) for i in range(4)])
    kept = F.when(name.startswith("+"), 2).when(name.startswith("0"), 1).otherwise(0)
    phone = F.concat(F.substring(name, F.lit(1), kept), F.substring(digits, F.lit(1), size - kept))
    body = F.concat(F.substring(name, 1, 1), F.substring(digits, F.lit(1), size - 2))
    person = F.lit(None).cast("string")
    for (script, gender), titles in TITLES.items():
        ending, syllables = SURNAMES[script]
        # Later attempts take more syllables, so there is always another name.
        parts = F.transform(F.sequence(F.lit(1), F.least(attempt + 3, F.lit(40))), lambda i: F.element_at(
            F.array(*map(F.lit, syllables)), F.conv(F.substring(seed, i, F.lit(1)), 16, 10).cast("int") + 1))
        first = F.element_at(F.array(*map(F.lit, FIRST_NAMES[script, gender])),
                             F.substring(digits, 1, 6).cast("int") % len(FIRST_NAMES[script, gender]) + 1)
        title = F.rtrim(F.regexp_extract(name, f"(?iu)^{TITLE}", 0))
        surname = F.initcap(F.concat(F.array_join(parts, ""), F.lit(ending)))
        full = F.when(F.regexp_replace(name, F.lit(f"(?iu)^{TITLE}"), F.lit("")).contains(" "), F.concat_ws(" ", F.initcap(title), first, surname)).otherwise(
            F.concat_ws(" ", F.initcap(title), surname))
        person = F.when(name.rlike(f"(?iu)^(?:{titles})\\.? "), full).otherwise(person)
    return (F.when(kind == "email", email).when(kind == "address", address).when(kind == "phone", phone)
            .when(kind == "card", F.concat(body, _check_digit(body))).otherwise(person))


def _poured(surrogate: Column, entity: Column) -> Column:
    """The surrogate's digits in the grouping of the mention they replace."""
    def put(state: Column, char: Column) -> Column:
        digit = char.rlike("[0-9]")
        return F.struct(
            F.concat(state["text"], F.when(digit, F.substring(state["left"], 1, 1)).otherwise(char)).alias("text"),
            F.when(digit, F.substring(state["left"], F.lit(2), F.lit(99))).otherwise(state["left"]).alias("left"))

    start = F.struct(F.lit("").alias("text"), F.regexp_replace(surrogate, "[^0-9]", "").alias("left"))
    return F.aggregate(F.split(entity, ""), start, put, lambda state: state["text"])


def assign_surrogates(found: DataFrame, key: str) -> DataFrame:
    """``kind``, ``name`` and ``surrogate``, all different, for the distinct identities in ``found``."""
    named = written(found.select("kind", "name").distinct().withColumn("attempt", F.lit(0)), "entities")
    while True:
        drawn = named.withColumn("surrogate", surrogate_of(F.col("kind"), F.col("name"), F.col("attempt"), key))
        drawn = written(drawn, "surrogates")
        same = ["kind", "surrogate"]
        shared = drawn.groupBy(*same).agg(F.min("name").alias("owner"), F.count("*").alias("n")).where("n > 1")
        real = named.select("kind", F.col("name").alias("real"))
        drawn_name = identity(F.col("kind"), F.col("surrogate"))
        again = (
            drawn.join(shared, same).where(F.col("name") != F.col("owner")).select("kind", "name")
            .union(drawn.withColumn("real", drawn_name).join(real, ["kind", "real"], "left_semi").select("kind", "name"))
            .distinct().withColumn("clash", F.lit(1))
        )
        again = written(again, "clashes")
        if again.isEmpty():
            return drawn.drop("attempt")
        named = drawn.join(again, ["kind", "name"], "left").select(
            "kind", "name", (F.col("attempt") + F.coalesce("clash", F.lit(0))).alias("attempt"))


def replace_entities(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """``docs`` with surrogates in ``text_col``, and ``n_entities``, the number of mentions replaced.

    Texts without an entity, nulls included, are returned as they were.  Ids
    play no part: equal texts, repeated rows among them, are replaced alike.
    Only texts with an entity are moved between tasks.
    """
    docs = docs.drop("n_entities")
    has_entity = F.coalesce(F.col(text_col).rlike(ENTITY), F.lit(False))
    touched = docs.where(has_entity).withColumn("_key", F.xxhash64(text_col))
    mentions = touched.select("_key", F.explode(F.array_distinct(entities(F.col(text_col)))).alias("entity")).distinct()
    kind, entity = F.col("kind"), F.col("entity")
    mentions = written(mentions.withColumn("kind", kind_of(entity)).withColumn("name", identity(kind, entity)), "mentions")
    people = written(link_people(mentions.where(kind == "person")), "people")
    mentions = mentions.where(kind != "person").unionByName(people)
    surrogates = small_side(assign_surrogates(mentions, key))
    new = F.when(kind.isin("phone", "card"), _poured(F.col("surrogate"), entity)).otherwise(F.col("surrogate"))
    # People are also replaced where their text names them without a title.
    bare, surname = untitled(entity), F.substring_index("surrogate", " ", -1)
    own = F.when(bare.contains(" "), F.regexp_replace("surrogate", r"^\S+ ", "")).otherwise(surname)
    title = F.regexp_extract(entity, f"^{TITLE}", 0)

    def pair(old: Column, new: Column, named: bool) -> Column:
        return F.struct(old.alias("old"), new.alias("new"), F.lit(named).alias("named"))

    pairs = F.when(kind == "person", F.array(
        pair(entity, F.concat(title, own), False), pair(bare, own, True), pair(F.substring_index(bare, " ", -1), surname, True),
    )).otherwise(F.array(pair(entity, new, False)))
    replaced = (
        mentions.join(surrogates, ["kind", "name"]).select("_key", F.inline(pairs))
        .groupBy("_key", "old").agg(F.min("new").alias("new"), F.max("named").alias("named"))
        .groupBy("_key").agg(F.map_from_entries(F.collect_list(F.struct("old", "new"))).alias("_new"),
                             F.sort_array(F.collect_list(F.when(F.col("named"), F.col("old"))), False).alias("_names"))
    )
    names = F.array_join(F.transform("_names", lambda x: F.concat(F.lit(r"\Q"), x, F.lit(r"\E"))), "|")
    pattern = F.when(F.size("_names") > 0, F.concat(F.lit(ENTITY + r"|(?<!\p{L})(?:"), names, F.lit(r")(?!\p{L})"))).otherwise(ENTITY)
    found = F.regexp_extract_all(F.col(text_col), pattern, F.lit(0))
    pieces = F.zip_with(F.split(F.col(text_col), pattern, -1), found,
                        lambda text, e: F.concat(text, F.coalesce(F.element_at("_new", e), F.lit(""))))
    touched = touched.join(replaced, "_key").withColumn("n_entities", F.size(found)).withColumn(
        text_col, F.array_join(pieces, ""))
    columns = [*docs.columns, "n_entities"]
    return touched.select(*columns).union(docs.where(~has_entity).withColumn("n_entities", F.lit(0)).select(*columns))
