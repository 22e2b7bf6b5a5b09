"""Given names and titles used to detect person names."""

import unicodedata
from collections.abc import Mapping

FEMALE = "female"
MALE = "male"
UNKNOWN = "unknown"

# Common given names in Latin, Cyrillic and Greek script, by typical gender. Excludes names that are also common words.
_GIVEN_NAMES = {
    FEMALE: """
        Alice Amélie Anna Barbara Camille Carmen Charlotte Chloé Claire Elena Elizabeth Emily Emma Fatima Hannah
        Helga Isabel Jane Jennifer Jessica Julia Katharina Laura Linda Lucía Margaret Maria Marie Mary María Monika
        Nathalie Olivia Patricia Priya Sabine Sarah Sofía Sophie Susan Ursula
        Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна
        Αικατερίνη Βασιλική Ελένη Μαρία Σοφία
    """,
    MALE: """
        Ahmed Alejandro Andreas Andrew Antonio Carlos Charles Daniel David Diego François George Hans Jacques James
        Javier John Joseph José Juan Jürgen Klaus Louis Luis Manuel Matthew Michael Miguel Nicolas Pablo Paul
        Peter Philippe Pierre Rahul Richard Robert Stefan Thomas William Wolfgang
        Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей
        Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος
    """,
}
_TITLES = {
    FEMALE: "Frau Madame Miss Mlle Mme Mrs Ms Señora Sra Srta госпожа κυρία",
    MALE: "Herr Monsieur Mr Señor Sr господин κύριος",
    UNKNOWN: "Dr Mx Prof",
}

GIVEN_NAMES: Mapping[str, str] = {
    name: gender for gender, names in _GIVEN_NAMES.items() for name in names.split()
}
TITLES: Mapping[str, str] = {
    title: gender for gender, titles in _TITLES.items() for title in titles.split()
}


def get_unicode_script(letter: str) -> str:
    """Return a letter's script (LATIN, CYRILLIC, CJK, etc.), taken from its Unicode name."""
    return unicodedata.name(letter, "UNKNOWN").split()[0]
