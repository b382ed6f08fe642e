"""Latin, Cyrillic and Greek name data for detecting person names and generating synthetic ones."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass
from random import Random

FEMALE = "female_name"
MALE = "male_name"
FAMILY = "family_name"


@dataclass(frozen=True)
class ScriptNameData:
    """Common given names, plus letters and gendered suffixes for synthetic names. Lists are space-separated."""

    female: str
    male: str
    consonants: str
    vowels: str
    female_endings: str
    male_endings: str
    family_endings: str
    feminine_family_endings: str = ""
    feminine_last_letters: str = ""


SCRIPTS = {
    "LATIN": ScriptNameData(
        female="Alice Ana Anna Barbara Camille Carmen Charlotte Claire Claudia Elena Elizabeth Emily Emma Fatima "
        "Hannah Isabel Jane Jennifer Jessica Julia Karen Laura Linda Lisa Lucía Maria María Marie Mary Monika Olivia "
        "Patricia Priya Sabine Sarah Sofia Sophie Susan",
        male="Ahmed Andreas Antonio Bob Carlos Charles Daniel David François George Hans James Javier Jean John José "
        "Joseph Juan Jürgen Klaus Louis Luis Manuel Michael Miguel Mohammed Nicolas Paul Peter Pierre Richard Robert "
        "Stefan Thomas William",
        consonants="bdfglmnprstv",
        vowels="aeiou",
        female_endings="na lia ra tte",
        male_endings="n ro mas rt",
        family_endings="son ner ley rez mont",
    ),
    "CYRILLIC": ScriptNameData(
        female="Анастасия Анна Дарья Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна",
        male="Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Пётр Сергей",
        consonants="бвгдзклмнрст",
        vowels="аеиоу",
        female_endings="на ла рия",
        male_endings="н мир слав",
        family_endings="ков нин рев",
        feminine_family_endings="кова нина рева",
        feminine_last_letters="ая",
    ),
    "GREEK": ScriptNameData(
        female="Αικατερίνη Άννα Βασιλική Ειρήνη Ελένη Μαρία Σοφία",
        male="Γεώργιος Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης",
        consonants="βγδκλμνπρτ",
        vowels="αειο",
        female_endings="νη λία ρα",
        male_endings="νος λης ρας",
        family_endings="κης πουλος",
        feminine_family_endings="κη πούλου",
        feminine_last_letters="αάηήυύ",
    ),
}

# English, German, French and Spanish honorifics, keyed by the kind of name that follows.
TITLES = {
    FEMALE: "Mrs Ms Miss Frau Mme Madame Sra Señora",
    MALE: "Mr Herr Monsieur Sr Señor",
    FAMILY: "Dr Prof",
}

GENDER_BY_TITLE = {
    title: kind for kind, titles in TITLES.items() for title in titles.split()
}
GENDER_BY_NAME = {
    name.lower(): kind
    for script in SCRIPTS.values()
    for kind, names in ((FEMALE, script.female), (MALE, script.male))
    for name in names.split()
}


def detect_script(name: str) -> ScriptNameData:
    return SCRIPTS.get(
        unicodedata.name(name[0], "").partition(" ")[0], SCRIPTS["LATIN"]
    )


def generate_name(kind: str, original: str, rng: Random, attempt: int) -> str:
    """Generate a lowercase name with the same script and gender as ``original``.

    Names get longer on later attempts, so retries never exhaust the available names.
    """
    script = detect_script(original)
    if kind != FAMILY and attempt == 0:
        return rng.choice(
            (script.female if kind == FEMALE else script.male).split()
        ).lower()
    family_endings = (
        script.feminine_family_endings
        if original[-1] in script.feminine_last_letters
        else script.family_endings
    )
    endings = {
        FEMALE: script.female_endings,
        MALE: script.male_endings,
        FAMILY: family_endings,
    }[kind]
    syllables = (
        rng.choice(script.consonants) + rng.choice(script.vowels)
        for _ in range(max(attempt + 1, 2))
    )
    return "".join(syllables) + rng.choice(endings.split())
