"""Detection patterns and format-preserving surrogate generators for each kind of PII.

All logic is built from Column expressions. Patterns use Java regex syntax.
"""

import hmac
import string
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names that are not also ordinary words, keyed by script and gender.
GIVEN_NAMES = {
    ("Latin", "female"): (
        "Alice Ana Anna Barbara Camille Carmen Claire Elena Elizabeth Emily Emma Fatima Hannah "
        "Jane Jennifer Julia Laura Linda Lucía Maria María Marie Mary Olivia Patricia Priya Sarah "
        "Sofia Sophie Susan"
    ),
    ("Latin", "male"): (
        "Ahmed Andreas Antonio Carlos Charles Daniel David François George Hans James Jean John "
        "José Joseph Juan Jürgen Klaus Louis Lukas Michael Miguel Mohammed Paul Peter Pierre "
        "Richard Robert Thomas William"
    ),
    ("Cyrillic", "female"): (
        "Анна Екатерина Елена Ирина Мария Наталья Оксана Ольга Светлана Татьяна"
    ),
    ("Cyrillic", "male"): (
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей"
    ),
    ("Greek", "female"): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία",
    (
        "Greek",
        "male",
    ): "Βασίλειος Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης",
}
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sr Sra"
# Surname suffixes that indicate gender.
GENDERED_ENDING = "sk[ia]|ová|[ое]ва?|ина?|ский|ская|ος|ης|ας|ου|η"
# Street types follow the name (English), precede it (French), precede the name and number
# (Spanish), or are suffixed to the name (German).
ENGLISH_STREETS = "Avenue|Boulevard|Drive|Lane|Road|Street|Ave|Blvd|Rd"
FRENCH_STREETS = "allée|avenue|boulevard|chemin|impasse|quai|rue"
SPANISH_STREETS = "Avenida|Calle|Paseo"
GERMAN_STREETS = "allee|gasse|strasse|straße|weg"
# Consonants and vowels used to generate pronounceable words in each script.
CONSONANTS_AND_VOWELS = {
    "Latin": ("bdfgklmnprstvz", "aeiou"),
    "Cyrillic": ("бвгдзклмнпрст", "аеиоу"),
    "Greek": ("βγδζκλμνπρτφ", "αεηιο"),
}

WORD_START = r"(?<![\p{L}\p{N}])"
WORD_END = r"(?![\p{L}\p{N}])"
NAME_WORD = r"\p{Lu}\p{Ll}\p{L}*+"
_NEXT_NAME = rf"(?: \p{{Lu}}\.)?[ -](?:\p{{Lu}}['’])?{NAME_WORD}"
_GIVEN_NAME_PATTERN = "|".join(" ".join(GIVEN_NAMES.values()).split())
# Group 1 captures up to three capitalised words after a title or starting with a known given name.
FULL_NAME = (
    rf"(?={NAME_WORD}\.?[ -]\p{{Lu}}){WORD_START}"
    rf"(?:(?:(?:{'|'.join(TITLES.split())})\.? ){{1,3}}+|(?=(?:{_GIVEN_NAME_PATTERN}){_NEXT_NAME}))"
    rf"({NAME_WORD}(?:{_NEXT_NAME}){{0,2}})"
)

_STREET_NAME = (
    rf"(?:(?:de la|de los|del|des|de|du) )?{NAME_WORD}(?:[ -]{NAME_WORD}){{0,2}}"
)
_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = r"\p{XDigit}{1,4}"
_ALPHABETS = (string.digits, string.ascii_lowercase, string.ascii_uppercase)
_HEX_ALPHABETS = (string.digits, "abcdef", "ABCDEF")
# Attempts before a surrogate grows by one character, in case its format has no unused values left.
_ATTEMPTS_PER_LENGTH = 8


def split_chars(text: Column) -> Column:
    """Split a string into an array of characters."""
    return F.regexp_extract_all(text, F.lit("(?s)."), 0)


def _seeded_randint(limit: Column | int, seed: Column, position: Column) -> Column:
    return F.pmod(F.xxhash64(seed, position), limit).cast("int")


def _randomize_chars(
    text: Column, seed: Column, get_alphabet: Callable[[Column, Column], Column]
) -> Column:
    """Replace each character with a random one from its alphabet, unless the alphabet is null."""

    def sample_char(character: Column, position: Column) -> Column:
        alphabet = get_alphabet(character, position)
        sampled = F.substring(
            alphabet, 1 + _seeded_randint(F.length(alphabet), seed, position), 1
        )
        return F.coalesce(sampled, character)

    return F.array_join(F.transform(split_chars(text), sample_char), "")


def _randomize_within_class(
    text: Column, seed: Column, alphabets: Sequence[str] = _ALPHABETS
) -> Column:
    def get_alphabet(character: Column, _: Column) -> Column:
        return F.coalesce(*(F.when(F.lit(a).contains(character), a) for a in alphabets))

    return _randomize_chars(text, seed, get_alphabet)


def _randomize_pronounceable(text: Column, seed: Column) -> Column:
    """Randomize digits and replace letters with alternating same-script consonants and vowels."""

    def get_alphabet(character: Column, position: Column) -> Column:
        alphabets = {
            script: F.lit(list(pair))[position % 2]
            for script, pair in CONSONANTS_AND_VOWELS.items()
        }
        script_cases = (
            F.when(character.rlike(rf"\p{{Is{name}}}"), chars)
            for name, chars in alphabets.items()
        )
        latin_fallback = F.when(character.rlike(r"\p{L}"), alphabets["Latin"])
        return F.coalesce(
            F.when(character.rlike(r"\p{N}"), string.digits),
            *script_cases,
            latin_fallback,
        )

    return _randomize_chars(text, seed, get_alphabet)


def _pad_for_attempt(text: Column, attempt: int) -> Column:
    return F.concat(
        text, F.repeat(F.right(text, F.lit(1)), attempt // _ATTEMPTS_PER_LENGTH)
    )


def _split_suffix(text: Column, suffix_pattern: str) -> tuple[Column, Column]:
    pattern = f"^(.+?)({suffix_pattern})?$"
    return F.regexp_extract(text, pattern, 1), F.regexp_extract(text, pattern, 2)


def _luhn_remainder(digits: Column) -> Column:
    def weight_digit(digit: Column, position: Column) -> Column:
        weighted = (F.ascii(digit) - ord("0")) * (1 + position % 2)
        return F.when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = F.transform(split_chars(F.reverse(digits)), weight_digit)
    return F.aggregate(terms, F.lit(0), lambda total, value: total + value) % 10


def _generate_code(value: Column, seed: Column, attempt: int) -> Column:
    template = _pad_for_attempt(value, attempt)
    as_hex = _randomize_within_class(template, seed, _HEX_ALPHABETS)
    return F.when(value.rlike(r"^\p{XDigit}+$"), as_hex).otherwise(
        _randomize_within_class(template, seed)
    )


def _generate_card(value: Column, seed: Column, attempt: int) -> Column:
    """Generate a card number with the same leading (network) digit and a valid Luhn check digit."""
    middle = _pad_for_attempt(F.substring(value, 2, F.length(value) - 2), attempt)
    digits = F.concat(F.substring(value, 1, 1), _randomize_within_class(middle, seed))
    check_digit = (10 - _luhn_remainder(F.concat(digits, F.lit("0")))) % 10
    return F.concat(digits, check_digit.cast("string"))


def _generate_iban(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an IBAN with the same country code and valid check digits."""

    def update_mod97(remainder: Column, character: Column) -> Column:
        number = F.conv(character, 36, 10).cast("int")
        return (remainder * F.when(number > 9, 100).otherwise(10) + number) % 97

    country = F.substring(value, 1, 2)
    account = _randomize_within_class(
        _pad_for_attempt(F.substr(value, F.lit(5)), attempt), seed
    )
    check_digits = 98 - F.aggregate(
        split_chars(F.concat(account, country, F.lit("00"))), F.lit(0), update_mod97
    )
    return F.format_string("%s%02d%s", country, check_digits, account)


def _generate_email(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an email address with the same punctuation and top-level domain."""
    address, tld = _split_suffix(value, r"\.[^.]+")
    return F.concat(
        _randomize_pronounceable(_pad_for_attempt(address, attempt), seed), tld
    )


def _generate_name(value: Column, seed: Column, attempt: int) -> Column:
    stem, suffix = _split_suffix(value, GENDERED_ENDING)
    return F.concat(
        _randomize_pronounceable(_pad_for_attempt(stem, attempt), seed), suffix
    )


def _generate_street(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an address with the same street type and no leading zero in the house number."""
    leading = rf"(?<=^\d{{0,5}})(?:{FRENCH_STREETS}|{SPANISH_STREETS})"
    trailing = rf"(?:{ENGLISH_STREETS}|{GERMAN_STREETS})(?=\d*$)"
    type_pattern = F.lit(f"{trailing}|{leading}(?!.*{trailing})".lower())
    randomized = _randomize_pronounceable(_pad_for_attempt(value, attempt), seed)
    with_type = F.overlay(
        randomized,
        F.regexp_substr(value, type_pattern),
        F.regexp_instr(value, type_pattern),
    )
    return F.regexp_replace(F.coalesce(with_type, randomized), r"(?<!\d)0", "1")


def _generate_ipv4(value: Column, seed: Column, attempt: int) -> Column:
    """Generate an IPv4 address with the same number of digits per octet.

    After repeated collisions, fall back to any IPv4 address and finally to an IPv6 address.
    """

    def generate_octet(original: Column, position: Column) -> Column:
        if attempt >= _ATTEMPTS_PER_LENGTH:
            return _seeded_randint(256, seed, position)
        bounds = F.lit([0, 10, 100, 256])
        low = bounds[F.length(original) - 1]
        high = bounds[F.length(original)]
        return low + _seeded_randint(high - low, seed, position)

    if attempt >= 4 * _ATTEMPTS_PER_LENGTH:
        return F.concat(
            F.lit("fd00:"), F.regexp_replace(F.substring(seed, 1, 16), "....", ":$0")
        )
    return F.array_join(
        F.transform(F.split(value, r"\."), generate_octet).cast("array<string>"), "."
    )


@dataclass(frozen=True)
class PiiKind:
    """Detection and replacement rules for one kind of PII.

    A mention consists of a `prefix`, which is preserved, and a `body`, which is replaced. The
    body's `significant` characters form the entity value, so entity matching ignores separators
    and, unless `exact_case` is set, case. `draw` generates a surrogate from a value, a random seed
    and the number of previous attempts. Values that fail `is_valid` are not treated as PII.
    """

    name: str
    body: str
    draw: Callable[[Column, Column, int], Column]
    prefix: str = ""
    significant: str = "."
    exact_case: bool = False
    is_valid: Callable[[Column], Column] | None = None

    @property
    def pattern(self) -> str:
        """Regex for a full mention, with the body as its only capture group."""
        return f"(?:{self.prefix})({self.body})"


IDENTIFIERS = (
    PiiKind(
        "email",
        r"[\p{L}\p{N}_][\p{L}\p{N}._%+-]{0,127}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}\p{L}{2,24}",
        _generate_email,
    ),
    PiiKind(
        "secret",
        r"[^\s\"',;<>]{6,}+",
        _generate_code,
        # Match a well-known API key prefix, or an assignment to a name that suggests a secret.
        prefix=(
            r"A[KS]IA(?=[A-Z0-9]{16}\b)|(?:gh[pousr]_|[sp]k_(?:live|test)_|xox[abp]-)(?=[\w-]{16})"
            r"|(?i:password|passwd|pwd|secret|token|(?:api|access|secret)[_-]?key)[\"']?"
            r" ?(?:= ?[\"']|=(?! )|[=:] ?[\"']?(?=[^\s\d]{0,64}+\d))"
        ),
        significant="[A-Za-z0-9]",
        exact_case=True,
        is_valid=lambda value: value != "",
    ),
    PiiKind("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)", _generate_ipv4),
    PiiKind(
        "ipv6",
        rf"{_HEX_GROUP}(?::{_HEX_GROUP}){{7}}|(?=\p{{XDigit}}{{4}})(?=[a-fA-F:]{{0,39}}+\d)"
        rf"(?:{_HEX_GROUP}:){{1,6}}(?::{_HEX_GROUP}){{1,6}}",
        lambda value, seed, attempt: _randomize_within_class(
            _pad_for_attempt(value, attempt), seed, _HEX_ALPHABETS
        ),
    ),
    PiiKind("social_security", r"\d{3}-\d{2}-\d{4}", _generate_code, significant=r"\d"),
    PiiKind(
        "card",
        r"(?<!\d\.)(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
        _generate_card,
        significant=r"\d",
        is_valid=lambda value: _luhn_remainder(value) == 0,
    ),
    PiiKind(
        "phone",
        r"(?:\(\d{3}\)[ -]?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|(?:\(\d{1,4}\) ?)?\d{1,12}+(?:[ .-]\d{2,8}+){0,4}",
        _generate_code,
        # Require either a country code or North American formatting.
        prefix=(
            r"\+(?:\d{1,3}[ .-]|[17]|\d\d)"
            r"|(?=\(\d{3}\)[ -]?\d{3}[ .-]\d{4}|(?:\d{3}[.-]){2}\d{4})"
        ),
        significant=r"\d",
        is_valid=lambda value: F.length(value) >= 7,
    ),
    PiiKind(
        "iban",
        r"[A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d[A-Z0-9]{3}){2,6}(?: ?\d[A-Z0-9]{0,2})?",
        _generate_iban,
        significant="[A-Z0-9]",
        exact_case=True,
    ),
    PiiKind(
        "street",
        rf"\d{{1,5}}+ (?:(?:{NAME_WORD} ){{1,3}}(?:{ENGLISH_STREETS})"
        rf"|(?:{FRENCH_STREETS}) {_STREET_NAME})"
        rf"|(?:(?:{SPANISH_STREETS}) {_STREET_NAME},?|{NAME_WORD}(?= \d)(?<={GERMAN_STREETS}))"
        r" \d{1,3}",
        _generate_street,
        significant=r"[\p{L}\d]",
    ),
)
# A single word of a person's name. Which words count as names is determined per text.
NAME = PiiKind("name", NAME_WORD, _generate_name)
KINDS = (*IDENTIFIERS, NAME)


def given_name_surrogates(key: str) -> Column:
    """Map each known given name, lowercased, to another with the same script and gender."""
    names, surrogates = [], []
    for group in GIVEN_NAMES.values():
        group_names = group.lower().split()
        group_names.sort(
            key=lambda name: hmac.digest(key.encode(), name.encode(), "sha256")
        )
        names += group_names
        surrogates += group_names[1:] + group_names[:1]
    return F.str_to_map(F.lit(",".join(map(":".join, zip(names, surrogates)))))
