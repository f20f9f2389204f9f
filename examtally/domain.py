"""Exam domain constants: keys, subjects, report fields and place names."""

from typing import NamedTuple


class Subject(NamedTuple):
    """An exam paper and the record fields that hold its marks."""

    name: str
    initial: str
    appeal: str
    final: str


SUBJECTS = (
    Subject("romanian", "ri", "ra", "rf"),
    Subject("math", "mi", "ma", "mf"),
    Subject("native", "lmi", "lma", "lmf"),
)

# All mark fields of a result record; "mev" is the overall grade.
MARK_FIELDS = ("mev", *(field for subject in SUBJECTS for field in subject[1:]))

# Stored marks for each paper: the effective mark and the initial mark that an appeal replaced.
PAPER_FIELDS = tuple(
    f"{subject.name}{suffix}" for subject in SUBJECTS for suffix in ("", "_initial")
)

# IDs are unique only within a year. The most selective column comes first because Spark
# sorts on a prefix of the first key.
CANDIDATE_KEY = ["candidate_id", "exam_year"]
SCHOOL_KEY = ["school_id", "exam_year"]
ENTITY_KEY = ["entity_id", "level", "exam_year"]

SCHOOL_ATTRIBUTES = (
    "county",
    "locality",
    "village",
    "area",
    "school_type",
    "school_name",
)

# Minimum passing mark.
PASS_MARK = 5

# Top-N% candidate groups included in reports.
TOP_PERCENTS = (10, 25, 50)

# Half-point grade buckets in descending order, labeled by ten times their lower bound.
BUCKETS = tuple(range(100, 5, -5))

TOP_FIELDS = tuple(f"{prefix}{percent}" for percent in TOP_PERCENTS for prefix in "nm")
GRADE_FIELDS = ("mean", *TOP_FIELDS)
BUCKET_FIELDS = tuple(f"p{bucket}" for bucket in BUCKETS)
REPORT_FIELDS = ("present", "absent", *GRADE_FIELDS, *BUCKET_FIELDS)

NATION_ID = "RO"
NATION_NAME = "ROMÂNIA"
CAPITAL_COUNTY = "B"

URBAN = "URBAN"
RURAL = "RURAL"
ALL_AREAS = "GLOBAL"

# Prefix of the capital's locality names in the registry. Its Ş has a cedilla (U+015E).
CAPITAL_PREFIX = "BUCUREŞTI"

# School types, and the name prefixes that identify a high school.
HIGH_SCHOOL = "liceu"
ORDINARY_SCHOOL = "scoala"
HIGH_SCHOOL_PREFIXES = ("liceul", "colegiul")

# Entities that the dashboard compares by default.
DEFAULT_ENTITIES = ("RO", "RO:URBAN", "RO:RURAL", "B", "B:SECTORUL 1", "B:SECTORUL 2")

# Romania's 41 counties and its capital, by code.
COUNTY_NAMES = {
    "AB": "ALBA",
    "AG": "ARGEȘ",
    "AR": "ARAD",
    "B": "BUCUREȘTI",
    "BC": "BACĂU",
    "BH": "BIHOR",
    "BN": "BISTRIȚA-NĂSĂUD",
    "BR": "BRĂILA",
    "BT": "BOTOȘANI",
    "BV": "BRAȘOV",
    "BZ": "BUZĂU",
    "CJ": "CLUJ",
    "CL": "CĂLĂRAȘI",
    "CS": "CARAȘ-SEVERIN",
    "CT": "CONSTANȚA",
    "CV": "COVASNA",
    "DB": "DÂMBOVIȚA",
    "DJ": "DOLJ",
    "GJ": "GORJ",
    "GL": "GALAȚI",
    "GR": "GIURGIU",
    "HD": "HUNEDOARA",
    "HR": "HARGHITA",
    "IF": "ILFOV",
    "IL": "IALOMIȚA",
    "IS": "IAȘI",
    "MH": "MEHEDINȚI",
    "MM": "MARAMUREȘ",
    "MS": "MUREȘ",
    "NT": "NEAMȚ",
    "OT": "OLT",
    "PH": "PRAHOVA",
    "SB": "SIBIU",
    "SJ": "SĂLAJ",
    "SM": "SATU MARE",
    "SV": "SUCEAVA",
    "TL": "TULCEA",
    "TM": "TIMIȘ",
    "TR": "TELEORMAN",
    "VL": "VÂLCEA",
    "VN": "VRANCEA",
    "VS": "VASLUI",
}
