"""Detect PII in text with regular expressions and normalize each mention to an entity.

A mention is a raw text span. Its entity is a ``kind`` and a canonical ``value`` with formatting
removed, so "+1 (415) 555-0123" and "415.555.0123" resolve to the same phone number.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from farebook.llm.columns import let

# Common given names, by script and gender.
GIVEN_NAMES = {
    ("latin", "female"): (
        "Alice Amanda Anna Barbara Camille Carmen Charlotte Claudia Elena Elizabeth Emily Emma "
        "Fatima Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Margaret "
        "Maria Marie Mary Monika Nathalie Olivia Patricia Priya Sabine Sarah Sofia Sophie Susan"
    ),
    ("latin", "male"): (
        "Ahmed Alejandro Andreas Andrew Antoine Antonio Carlos Charles Daniel David François "
        "George Hans Jacques James Javier John José Joseph Juan Jürgen Klaus Luis Matthew "
        "Michael Miguel Mohammed Nicolas Paul Peter Pierre Rahul Richard Robert Stefan Steven "
        "Thomas William"
    ),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия",
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей",
    ("greek", "female"): "Βασιλική Γεωργία Δήμητρα Ειρήνη Ελένη Κατερίνα Μαρία Σοφία",
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος",
}

# Honorifics that precede a name.
TITLES = "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra"

# Particles that can appear between the parts of a name.
PARTICLES = "al bin da de del della den der di dos du la le van von zu"

# Street types, keyed by position relative to the street name: after, before or joined as a suffix.
STREET_WORDS = {
    "after": "Ave Avenue Blvd Boulevard Court Drive Lane Rd Road Street Terrace",
    "before": "Avenida Avenue Boulevard Calle Plaza Rue avenue boulevard rue",
    "joined": "allee gasse strasse straße",
}

GIVEN_NAME, OTHER_NAME = "given_name", "name"


def _regex_alternation(words: str) -> str:
    return f"(?:{'|'.join(words.split())})"


# Thai, Japanese, Chinese and Korean characters, which can adjoin a mention without whitespace.
_UNSPACED_SCRIPTS = r"฀-๿぀-鿿가-힯"
_ALNUM = rf"[\p{{L}}\p{{N}}&&[^{_UNSPACED_SCRIPTS}]]"
_START, _END = f"(?<!{_ALNUM})", f"(?!{_ALNUM})"

_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}{1,30}+(?:-?\p{Lu}\p{Ll}{1,30}+)?"
_NAME_CONNECTOR = rf"(?:\p{{Lu}}\. ?|{_regex_alternation(PARTICLES)} ){{0,3}}"

# Prefixes that identify a secret and are preserved: an assignment to a credential keyword, an
# issuer prefix, or a private key header.
_SECRET_ASSIGNMENT = (
    r"""(?:(?i:(?:access|api|private|secret)[_-]?key|passwd|password|secret|token)"""
    r"""["']? ?[:=] ?["']?|Bearer (?=[\w+/-]{16}))"""
)
_ISSUER_PREFIX = r"(?:AKIA|eyJ|gh[opsu]_|sk-|xox[bp]-)(?=[\w-]{16})"
_KEY_HEADER = r"BEGIN (?:[A-Z]++ )?PRIVATE KEY-----\s++"
SECRET_PREFIX = (
    f"(?:{_SECRET_ASSIGNMENT}(?:{_ISSUER_PREFIX})?|{_ISSUER_PREFIX}|{_KEY_HEADER})"
)

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_HOUSE_NUMBER = r"\d{1,5}[A-Za-z]?"
_STREET_NAME = rf"{_NAME}(?: {_NAME}){{0,2}}"

# The identifying parts of a street address: the house number and street name.
STREET_PART = (
    rf"\d++|{_START}(?!{_regex_alternation(' '.join(STREET_WORDS.values()))}{_END})"
    rf"(?:\p{{Lu}}\p{{Ll}}+?(?={_regex_alternation(STREET_WORDS['joined'])} )|{_NAME})"
)

# Regex for each entity kind. If several match, the first takes precedence. A plain word, as in
# "password: required", is not treated as a secret.
PII_PATTERNS = {
    "email": (
        rf"(?:{_ALNUM}[{_ALNUM}._%+-]{{0,127}}+|[{_UNSPACED_SCRIPTS}]{{1,4}})@"
        r"[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){0,8}"
        rf"\.(?:[\p{{L}}&&[^{_UNSPACED_SCRIPTS}]]{{2,24}}|[{_UNSPACED_SCRIPTS}]{{2}})"
    ),
    "secret": (
        rf"{_KEY_HEADER}[A-Za-z0-9+/=\s]{{16,}}[A-Za-z0-9+/=]"
        rf"|{SECRET_PREFIX}(?![A-Z]?[a-z]++[!*]*+(?![\w+/@#$%-]))"
        r"[A-Za-z0-9][\w+/@!#$%*-]{6,}[\w+/-](?:\.[\w-]{16,}+){0,4}"
    ),
    "ipv4": rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)",
    "ipv6": (
        rf"(?:{_HEXTET}:){{7}}{_HEXTET}"
        rf"|(?:(?:{_HEXTET}:){{2,6}}|(?i:f[cde][0-9a-f]{{2}}):)(?::{_HEXTET}){{1,5}}"
    ),
    "mac": r"[0-9A-Fa-f]{2}(?:(?::[0-9A-Fa-f]{2}){5}|(?:-[0-9A-Fa-f]{2}){5})",
    "iban": r"[A-Z]{2}\d\d ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?",
    "card": r"(?<!\d\.)(?:\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}|\d{15,16})",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[.-])\d{3}[ .-]\d{4}"
        r"|\+\d(?:[ .()-]{0,2}\d){9,13}"
        r"|(?iu:fax|mobile?|phone|t[eé]l(?:[eé](?:f|ph)on[eo]?)?)\.?:? ?"
        r"\(?0(?:[ ./()-]{0,2}\d){7,11}"
    ),
    "street": (
        rf"{_HOUSE_NUMBER} {_STREET_NAME} {_regex_alternation(STREET_WORDS['after'])}"
        rf"|{_HOUSE_NUMBER},? {_regex_alternation(STREET_WORDS['before'])} {_NAME_CONNECTOR}{_STREET_NAME}"
        rf"|{_regex_alternation(STREET_WORDS['before'])} {_NAME_CONNECTOR}{_STREET_NAME},? {_HOUSE_NUMBER}(?![.-]\d)"
        rf"|\p{{Lu}}\p{{Ll}}{{2,30}}{_regex_alternation(STREET_WORDS['joined'])} {_HOUSE_NUMBER}(?![.-]\d)"
    ),
}

_ANY_PII_PATTERN = "|".join(PII_PATTERNS.values())

# Every PII match contains one of these, and scanning for them is much faster than the full regex.
_PII_PREFILTER = r"[\d@:=_-]|AKIA|Bearer |eyJ"

_ALL_GIVEN_NAMES = " ".join(GIVEN_NAMES.values())
_PERSON = (
    rf"(?=\p{{Lu}}\p{{Ll}}++\.? {_NAME_CONNECTOR}\p{{Lu}}){_START}"
    rf"(?:(?:{_regex_alternation(TITLES)}\.? ){{1,3}}{_NAME_CONNECTOR}"
    rf"|(?={_regex_alternation(_ALL_GIVEN_NAMES)} {_NAME_CONNECTOR}{_NAME}{_END}))"
    rf"({_NAME}(?: {_NAME_CONNECTOR}{_NAME}){{0,2}}){_END}"
)


def build_mention_pattern(text: Column) -> Column:
    """Build a regex matching all mentions in ``text``, or null if it cannot contain any.

    A person is detected by a title, or by a known given name followed by another name, with
    optional initials and particles in between. Each part of that name is then matched throughout
    the same text, including in uppercase, so a later standalone surname is also found.
    """

    def build_pattern(names: Column) -> Column:
        alternatives = F.concat_ws(
            "|", F.lit(_ANY_PII_PATTERN), F.sort_array(names, asc=False)
        )
        may_contain_pii = (F.size(names) > 0) | text.rlike(_PII_PREFILTER)
        return F.when(
            may_contain_pii,
            F.concat(F.lit(f"{_START}(?:"), alternatives, F.lit(f"){_END}")),
        )

    person_names = F.regexp_extract_all(text, F.lit(_PERSON), 1)
    name_parts = F.regexp_extract_all(F.array_join(person_names, " "), F.lit(_NAME), 0)
    name_variants = F.flatten(
        F.transform(name_parts, lambda part: F.array(part, F.upper(part)))
    )
    return let(F.array_distinct(name_variants), build_pattern)


def parse_entity(mention: Column) -> Column:
    """Parse a mention into a struct of its entity ``kind`` and canonical ``value``."""
    kind_matches = [
        F.when(mention.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in PII_PATTERNS.items()
    ]
    name = F.initcap(mention)
    name_kind = F.when(name.isin(_ALL_GIVEN_NAMES.split()), GIVEN_NAME).otherwise(
        OTHER_NAME
    )
    national_number = F.regexp_replace(mention, r"^\+\d{1,3}[ .(-]|\D", "")
    values_by_kind = {
        (GIVEN_NAME, OTHER_NAME): name,
        ("email", "ipv6"): F.lower(mention),
        ("mac",): F.translate(F.lower(mention), "-", ":"),
        ("secret",): F.regexp_replace(mention, f"^{SECRET_PREFIX}", ""),
        ("iban", "card", "ssn"): F.translate(mention, " -", ""),
        ("phone",): F.right(national_number, F.lit(10)),
    }

    def build_entity(kind: Column) -> Column:
        return F.struct(
            kind.alias("kind"),
            switch_on_kind(kind, values_by_kind, mention).alias("value"),
        )

    return let(F.coalesce(*kind_matches, name_kind), build_entity)


def switch_on_kind(
    kind: Column, cases: dict[tuple[str, ...], Column], otherwise: Column
) -> Column:
    """Build a CASE WHEN expression on ``kind``. Only the matching branch is evaluated."""
    for kinds, case in cases.items():
        otherwise = F.when(kind.isin(*kinds), case).otherwise(otherwise)
    return otherwise
