"""Replace personal data by surrogates, on built-in functions.

Every entity gets a keyed surrogate of its own type: digits become digits,
letters letters of the same case, addresses stay valid, card numbers keep their
check digit, and names keep gender and script. Equal entities, also when
written differently, get equal surrogates in all documents. Surrogates of
different entities are checked for collisions, with each other and with real
entities, and drawn again until all are distinct.

A title shows that a name follows. Given and family names are entities of their
own, and a name found once is replaced wherever it stands in the same document,
so "Mr John Smith", "Dr Smith" and "John Smith" keep one family name.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.llm.common import read_rows, written

KEY_SETTING = "spark.streamlens.surrogates.key"  # secret from which surrogates are drawn
LAST_DRAW = 60  # entities that still share a surrogate after so many draws keep it
MALE = ["Mr", "Sir", "Herr", "Monsieur", "Señor", "Господин"]
FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Madame", "Mme", "Señora", "Господиня", "Госпожа"]
NEUTRAL = ["Dr", "Prof", "Professor", "Доктор", "Профессор"]
NAMES = {  # given names by script and gender
    ("latin", "male"): ["Adam", "Bruno", "David", "Felix", "Hugo", "Leo", "Martin", "Oscar", "Paul", "Simon"],
    ("latin", "female"): ["Alma", "Clara", "Diana", "Emma", "Julia", "Laura", "Nora", "Olivia", "Rosa", "Vera"],
    ("cyrillic", "male"): ["Антон", "Борис", "Виктор", "Иван", "Максим", "Олег", "Павел", "Роман", "Степан", "Юрий"],
    ("cyrillic", "female"): ["Алла", "Вера", "Дарья", "Елена", "Ирина", "Лидия", "Мария", "Нина", "Ольга", "Юлия"]}
SYLLABLES = {"latin": ["ba", "den", "fo", "gar", "hel", "kin", "lo", "mar", "nor", "pet", "ri", "sol", "ta", "ven", "wil", "zan"],
             "cyrillic": ["ба", "вен", "гор", "дел", "зан", "кин", "ло", "мар", "нор", "пет", "ри", "сол", "та", "фо", "хел", "шин"]}
ENDING = {("latin", "male"): "us", ("latin", "female"): "a", ("cyrillic", "male"): "ий", ("cyrillic", "female"): "ия"}
TITLE = "|".join(sorted(MALE + FEMALE + NEUTRAL, key=len, reverse=True))
NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{L}+(?:-\p{Lu}\p{L}+)*+"
TITLED = rf"(?<!\w)(?:(?:{TITLE})\.? )++{NAME}(?: {NAME})?"
# What a name is, the surest reading last; written before it, it tells equal words of different use apart.
FAMILY, GIVEN, WOMAN, MAN = "1 family:", "2 given:", "3 woman:", "4 man:"
PART = r"^\d \w+:"
SECRET_NAME = "(?i:password|passwd|token|secret|api[_-]?key)"
PATTERN = r"(?<!\w)(?:" + "|".join([
    r"(?<![.+-])[\w.+-]++@[\w-]++(?:\.[\w-]++)+",  # e-mail address
    r"(?<!\.)\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)",  # IPv4 address
    r"\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7}(?!\w)",  # card number
    r"\d{4}[ -]\d{6}[ -]\d{5}(?!\w)",  # card number in groups of 4, 6 and 5
    r"\+1(?:[ ./()-]{0,3}\d){10}(?!\w)",  # telephone number of North America, always as long
    r"\+\d(?:[ ./()-]{0,3}\d){7,14}(?!\w)",  # telephone number with country code, in any grouping
    r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{2,4}\)|\d{2,4})[ .-]\d{3,4}[ .-]\d{4}(?!\w)",  # telephone number
    r"\d{3}-\d{2}-\d{4}(?!\w)",  # social security number
    SECRET_NAME + r"\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{6,}",  # named secret
    r"(?=[A-Za-z_]{0,40}\d)[A-Za-z0-9_]{16,}+",  # key or account number: a long run with a digit
]) + ")"
SECRET = rf"^(?:{SECRET_NAME}\s*[=:]\s*[\"']?)"


# Country codes start alike only where they are equally long, so they are known without a sign after them.
COUNTRY = r"^\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})[ .-]?"


def canonical(entity: Column) -> Column:
    """One spelling for an entity: lower case, without country code and signs that only group digits."""
    plain = F.lower(F.regexp_replace(entity, rf"{SECRET}|{COUNTRY}", ""))
    return F.when(plain.rlike(r"^[\d ()+-]+$") | entity.rlike(r"^\+[\d ./()-]+$"), F.regexp_replace(plain, r"[^\d]", "")).otherwise(plain)


def drawn(noise: Column, at: Column | int, below: int) -> Column:
    """Number ``at`` of the stream ``noise`` (hex digits), below ``below``."""
    start = (F.lit(at) if isinstance(at, int) else at) % 60 * 4 + 1
    return (F.conv(F.substr(noise, start.cast("int"), F.lit(4)), 16, 10).cast("int") % below).cast("int")


def pick(options: list[str], number: Column) -> Column:
    return F.element_at(F.array(*map(F.lit, options)), number + 1)


def names_in(text: Column) -> Column:
    """Names in ``text`` that follow a title, each once, as their use and the name itself."""
    def parts(found: Column) -> Column:
        title = F.regexp_extract(found, rf"^(?:(?:{TITLE})\.? )++", 0)
        names = F.split(F.substr(found, F.length(title) + 1), " ")
        is_of = lambda titles: title.rlike(rf"(?:^| )(?:{'|'.join(titles)})\.? ")
        use = F.when(is_of(FEMALE), WOMAN).when(is_of(MALE), MAN).otherwise(GIVEN)
        return F.transform(names, lambda name, i: F.concat(F.when(i == F.size(names) - 1, FAMILY).otherwise(use), name))

    return F.array_distinct(F.flatten(F.transform(F.regexp_extract_all(text, F.lit(TITLED), F.lit(0)), parts)))


def other_name(entity: Column, noise: Column, attempt: Column) -> Column:
    """A name of the same use, gender and script; later attempts have longer ones."""
    female = entity.startswith(WOMAN) | (entity.startswith(GIVEN) & (drawn(noise, 50, 2) == 0))

    def of(script: str) -> Column:
        made = lambda n: F.initcap(F.array_join(F.transform(F.sequence(F.lit(1), n), lambda k: pick(SYLLABLES[script], drawn(noise, k, 16))), ""))
        given = lambda gender: (F.when(attempt == 0, pick(NAMES[script, gender], drawn(noise, 0, 10)))
                                .otherwise(F.concat(made(attempt + 1), F.lit(ENDING[script, gender]))))
        return F.when(entity.startswith(FAMILY), made(attempt + 3)).when(female, given("female")).otherwise(given("male"))

    return F.when(entity.rlike(r"\p{IsCyrillic}"), of("cyrillic")).otherwise(of("latin"))


def other_characters(entity: Column, noise: Column) -> Column:
    """Digits for digits and letters for letters.

    Marks stay, and so does what tells the type: the word before a secret, a
    country code, a key's known prefix, a card's first digit.
    """
    fixed = F.regexp_extract(entity, rf"{SECRET}|{COUNTRY}|^AKIA|^\d(?=[\d -]{{12,}}$)", 0)
    rest = F.substr(entity, F.length(fixed) + 1)
    hexadecimal = F.lower(rest).rlike(r"^[0-9a-f]{16,}$") & rest.rlike("[a-fA-F]")

    def other(c: Column, before: Column) -> Column:
        at = F.length(F.regexp_replace(before, r"[^\p{L}\p{N}]", ""))
        low = F.when(hexadecimal, pick(list("abcdef"), drawn(noise, at, 6))).otherwise(pick([chr(97 + k) for k in range(26)], drawn(noise, at, 26)))
        return (F.when(c.rlike(r"\d"), drawn(noise, at, 10).cast("string")).when(c.rlike(r"\p{Lu}"), F.upper(low))
                .when(c.rlike(r"\p{IsCyrillic}"), pick([chr(0x430 + k) for k in range(32)], drawn(noise, at, 32)))
                .when(c.rlike(r"\p{L}"), low).otherwise(c))

    letters = F.transform(F.split(rest, ""), lambda c, i: other(c, F.substr(rest, F.lit(1), i)))
    return F.concat(fixed, F.array_join(letters, ""))


def luhn_sum(digits: Column) -> Column:
    """Check sum of a string of digits: every second one from the right doubled."""
    each = F.transform(F.split(F.reverse(digits), ""), lambda c, i: c.cast("int") * (i % 2 + 1))
    return F.aggregate(each, F.lit(0), lambda s, x: s + x - F.when(x > 9, 9).otherwise(0)) % 10


def other_number(entity: Column, noise: Column) -> Column:
    """As ``other_characters``; a number that passed the card check passes it again."""
    made = other_characters(entity, noise)
    digits = F.regexp_replace(made, r"\D", "")
    last = (F.right(digits, F.lit(1)).cast("int") - luhn_sum(digits) + 10) % 10
    card = F.length(digits).between(13, 19) & (luhn_sum(F.regexp_replace(entity, r"\D", "")) == 0)
    return F.when(card, F.concat(F.substr(made, F.lit(1), F.length(made) - 1), last.cast("string"))).otherwise(made)


def surrogate(entity: Column, attempt: Column, key: str) -> Column:
    """The replacement of ``entity``; another ``attempt`` gives another one."""
    seed = F.concat_ws("|", F.lit(key), canonical(entity), attempt.cast("string"))
    host = F.lower(F.substring_index(entity, "@", -1))
    streams = F.struct(entity.alias("entity"), F.concat(*[F.sha2(F.concat(seed, F.lit(f"|{k}")), 512) for k in range(2)]).alias("own"),
                       F.repeat(F.sha2(F.concat_ws("|", F.lit(key), host), 512), F.lit(2)).alias("host"))

    def made(s: Column) -> Column:
        e, noise = s["entity"], s["own"]
        address = F.array_join(F.transform(F.array(*map(F.lit, range(4))), lambda k: drawn(noise, k, 256).cast("string")), ".")
        host = F.substring_index(e, "@", -1)
        longer = F.array_join(F.transform(F.sequence(F.lit(0), attempt), lambda k: F.when(k > 3, pick(list("aeiou"), drawn(noise, k, 5))).otherwise("")), "")
        mail = F.concat(other_characters(F.substring_index(e, "@", 1), noise), longer, F.lit("@"),
                        other_characters(F.substring_index(host, ".", 1), s["host"]), F.regexp_replace(host, r"^[^.]+", ""))
        return (F.when(e.rlike(r"^[\w.+-]+@"), mail).when(e.rlike(r"^\d+(\.\d+){3}$"), address)
                .when(e.rlike(PART), other_name(e, noise, attempt))
                .when(e.rlike(r"^[\d -]{13,}$"), other_number(e, noise)).otherwise(other_characters(e, noise)))

    # A lambda's variable holds the hashes, which are then computed once an entity.
    return F.element_at(F.transform(F.array(streams), made), 1)


def redraws(entities: DataFrame, key: str) -> DataFrame:
    """``name, attempt`` of the entities (``entity``) whose first surrogate is not theirs alone.

    A type can have more entities than surrogates, such as short numbers; drawing ends at ``LAST_DRAW``.
    """
    known = written(entities.groupBy(canonical(F.col("entity")).alias("name")).agg(F.min("entity").alias("entity"))
                    .withColumn("attempt", F.lit(0)), "privacy")
    real = known.select(F.regexp_replace("name", PART, "").alias("made")).distinct()
    while True:
        drawn_now = known.withColumn("made", F.element_at(F.transform(F.array(surrogate(F.col("entity"), F.col("attempt"), key)), canonical), 1))
        owner = drawn_now.groupBy("made").agg(F.min(F.struct("attempt", "name")).alias("owner"))
        taken = F.coalesce(F.col("is_real"), F.lit(False)) | (F.col("owner.name") != F.col("name"))
        judged = (drawn_now.join(owner, "made").join(real.withColumn("is_real", F.lit(True)), "made", "left")
                  .select("name", "entity", F.when(taken, F.col("attempt") + 1).otherwise(F.col("attempt")).alias("attempt"), taken.alias("again")))
        judged = written(judged, "privacy")
        known = judged.drop("again")
        if judged.where(F.col("again") & (F.col("attempt") < LAST_DRAW)).isEmpty():
            return known.where("attempt > 0").select("name", "attempt")


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with every entity in ``text`` replaced, and ``entities``, their number.

    ``key`` is a secret: whoever knows it can test guesses against the surrogates.
    Null texts stay null and have no entities; texts without entities, other
    columns and row order stay as they are. Equal rows get equal results.
    """
    # All entities but names and named secrets hold one of a few characters; most texts need no closer look.
    titled = F.greatest(*[F.contains("text", F.lit(t)) for t in MALE + FEMALE + NEUTRAL])
    none = F.array().cast("array<string>")
    names = F.when(titled, names_in(F.col("text"))).otherwise(none)
    plain = F.transform("_names", lambda e: F.regexp_replace(e, PART, ""))
    spelled = F.array_sort(F.array_union(plain, F.transform(plain, F.upper)), lambda a, b: F.length(b) - F.length(a))
    pattern = F.when(F.size("_names") > 0, F.concat(F.lit(PATTERN + r"|(?<!\w)(?:"), F.array_join(spelled, "|"), F.lit(r")(?!\w)"))).otherwise(PATTERN)
    hint = (F.size("_names") > 0) | F.col("text").rlike(f"[0-9@]|{SECRET_NAME}")

    def entity(found: Column) -> Column:
        """What was found, with the surest use of a name before it."""
        use = F.array_max(F.filter("_names", lambda e: F.lower(F.regexp_replace(e, PART, "")) == F.lower(found)))
        return F.coalesce(use, found)

    held = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row")  # safe from columns of any name
    rows = (docs.select(held, F.col("text"), F.xxhash64("text", F.length("text")).alias("_doc"), names.alias("_names"))
            .withColumn("_pattern", pattern)
            .withColumn("_found", F.when(hint, F.regexp_extract_all("text", "_pattern", F.lit(0))).otherwise(none))
            .withColumn("_entities", F.when(F.size("_names") > 0, F.transform("_found", entity)).otherwise(F.col("_found"))))
    seen = written(rows.select(F.col("_doc").alias("doc"), F.explode(F.array_distinct("_entities")).alias("entity")), "privacy")
    again = redraws(seen.select("entity").distinct(), key)
    special = (seen.withColumn("name", canonical(F.col("entity"))).join(again, "name").groupBy("doc")
               .agg(F.map_from_entries(F.collect_set(F.struct("name", "attempt"))).alias("attempts")))
    joined = rows.join(written(special, "privacy"), F.col("_doc") == F.col("doc"), "left")

    def replaced(found: Column, e: Column) -> Column:
        new = surrogate(e, F.coalesce(F.element_at("attempts", canonical(e)), F.lit(0)), key)
        each = F.array(F.struct(new.alias("text"), (e.rlike(PART) & (found == F.upper(found))).alias("loud")))
        return F.element_at(F.transform(each, lambda x: F.when(x["loud"], F.upper(x["text"])).otherwise(x["text"])), 1)

    between = F.split("text", F.col("_pattern"), -1)
    text = F.array_join(F.flatten(F.zip_with(between, F.zip_with("_found", "_entities", replaced), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    text = F.when(F.size("_found") > 0, text).otherwise(F.col("text"))
    return joined.select(*[text.alias("text") if c == "text" else F.col(f"_row.`{c}`") for c in docs.columns],
                         F.greatest(F.size("_found"), F.lit(0)).alias("entities"))


def private_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's text with personal data replaced.

    The secret comes from the session's setting ``KEY_SETTING``. Without one, each run draws its own.
    """
    key = spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)
    return replace_entities(read_rows(spark, base_dir, "documents", "doc_id", "text"), key)
