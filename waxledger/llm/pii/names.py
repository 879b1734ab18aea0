"""Reference data and helpers for person and street names."""

from __future__ import annotations

import unicodedata

FEMALE, MALE = "female", "male"
LATIN = "LATIN"
CYRILLIC = "CYRILLIC"
GREEK = "GREEK"

# Common given names that are not also ordinary words, keyed by script and typical gender.
GIVEN_NAMES = {
    (
        LATIN,
        FEMALE,
    ): """
        alice anna barbara camille carmen charlotte claire elena elizabeth emily emma fatima giulia hannah helen isabel
        jane jennifer jessica julia karen laura linda lisa lucía margaret maria marie mary maría monika nancy olivia
        patricia priya sabine sarah sophie susan ursula
    """.split(),
    (
        LATIN,
        MALE,
    ): """
        ahmed alejandro andrew anthony bob brian carlos charles daniel david françois george hans jacques james javier
        john joseph josé juan jürgen kevin klaus luca matthew michael miguel mohammed paul peter philippe pierre raj
        richard robert stefan steven thomas william wolfgang
    """.split(),
    (
        CYRILLIC,
        FEMALE,
    ): "анна екатерина елена ирина јелена мария милица наталья ольга светлана татьяна юлия".split(),
    (
        CYRILLIC,
        MALE,
    ): "александр алексей андрей владимир дмитрий иван марко милан михаил николай павел сергей".split(),
    (
        GREEK,
        FEMALE,
    ): "αγγελική βασιλική γεωργία δήμητρα ελένη κατερίνα μαρία σοφία".split(),
    (
        GREEK,
        MALE,
    ): "βασίλης γιάννης γιώργος δημήτρης κώστας νίκος παναγιώτης χρήστος".split(),
}
GENDERS = {name: gender for (_, gender), names in GIVEN_NAMES.items() for name in names}

# Honorifics, keyed by the gender they imply. Capitalised words that follow one are treated as a name.
TITLES_BY_GENDER = {
    FEMALE: "Mrs Ms Miss Frau Madame Mme Señora Госпожа Κυρία".split(),
    MALE: "Mr Herr Herrn Monsieur Señor Господин Κύριος".split(),
    None: "Dr Prof".split(),
}
TITLES = {
    title: gender for gender, titles in TITLES_BY_GENDER.items() for title in titles
}

# Phrases that introduce a name, with the given name first.
INTRODUCTION_PHRASES = ["name is", "Name ist", "m'appelle", "llamo", "зовут"]

# After these greetings, a given name is detected even without a surname.
GREETINGS = ["Dear", "Hello", "Hi", "Thanks"]

# Suffixes that classify a given name as female when neither the name list nor a title gives its gender.
FEMALE_ENDINGS = tuple("a ie ine ette elle а я α ά η ή".split())

# Gendered surname suffixes. They are preserved so that male and female forms of a surname share a surrogate stem.
SURNAME_ENDINGS = "ская ский ова ева ина ов ев ин ић ου ος ης η ska ski ová".split()

# Street types, by position in the address: "12 Baker Street", "Bergweg 12", "12 rue Gambetta", "Calle Mayor 12".
STREET_TYPES_AFTER_NAME = "Street St. Avenue Ave. Road Rd. Lane Boulevard Blvd.".split()
STREET_TYPES_JOINED_TO_NAME = "straße strasse weg gasse allee platz".split()
STREET_TYPES_AFTER_NUMBER = "rue avenue boulevard impasse".split()
STREET_TYPES_BEFORE_NAME = "Calle Avenida Plaza Paseo".split()

# Particles in person and street names. They are preserved during replacement.
PARTICLES = "de del der des du la las los van von".split()

# Consonants and vowels used to generate synthetic names, keyed by script.
CONSONANTS_AND_VOWELS = {
    LATIN: ("bdfghklmnprstvz", "aeiou"),
    CYRILLIC: ("бвгдзклмнпрст", "аеиоу"),
    GREEK: ("βγδζκλμνπρτ", "αειο"),
}
GIVEN_NAME_ENDINGS = {
    (LATIN, FEMALE): "ina",
    (LATIN, MALE): "ert",
    (CYRILLIC, FEMALE): "ина",
    (CYRILLIC, MALE): "ан",
    (GREEK, FEMALE): "ίνα",
    (GREEK, MALE): "ιος",
}


def detect_script(word: str) -> str:
    """Return the Unicode script of the word's first character."""
    return unicodedata.name(word[0], "UNKNOWN").split()[0]


def infer_gender(given_name: str, title_gender: str | None = None) -> str:
    """Infer gender from the name list, falling back to ``title_gender`` and then to the name's suffix."""
    return (
        GENDERS.get(given_name)
        or title_gender
        or (FEMALE if given_name.endswith(FEMALE_ENDINGS) else MALE)
    )


def surname_stem(surname: str) -> str:
    """Return the surname without its gendered suffix."""
    suffixes = (
        suffix for suffix in SURNAME_ENDINGS if surname[3:].lower().endswith(suffix)
    )
    return surname[: len(surname) - len(next(suffixes, ""))]
