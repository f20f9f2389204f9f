"""Synthetic source files for 18 candidates, with a hand-computed expected report."""

import json
from pathlib import Path

REGISTRY_CSV = """\
Retea scolara

An scolar
,judet,localitate,,,,,sat,,mediu,,cod,,nume
,B,BUCUREŞTI SECTORUL 1,,,,,X,,URBAN,,0101,,Colegiul Alfa
,B,BUCUREŞTI SECTORUL 2,,,,,X,,URBAN,,102,,"Scoala ""Beta"", nr. 2"
,AB,AIUD,,,,,AIUD,,URBAN,,201,,LICEUL Gama
,AB,AIUD,,,,,SAT 1,,RURAL,,202,,Scoala Delta
,AB,ALBAC,,,,,ALBAC,,RURAL,,203,,Scoala de langa Liceul Vechi
,AB,ALBAC,,,,,ALBAC,,RURAL,,204,,Scoala Goala
,AB,BLAJ,,,,,BLAJ,,URBAN,,290,,Scoala Mutata
"""

REMAPS_CSV = "remap_id,exam_year,old_id,new_id\n1,2024,290,205\n"

EXTRA_SCHOOLS_CSV = (
    "extra_id,exam_year,school_id,county,locality,village,area,school_type,school_name\n"
    "1,2024,103,B,SECTORUL 2,SECTORUL 2,URBAN,scoala,Scoala Noua\n"
)

GRADES = {
    "B": {101: [10, 9.5, 9.5, 9.49, 7, 5.01, -2], 102: [8, 8.01], 103: [7.5]},
    "AB": {201: [6.5, 4.99, 1], 202: [5.25, -2], 203: [-2], 205: [9], 999: [6]},
}

# entity_id: present, absent, mean, n10, m10, n25, m25, n50, m50
EXPECTED_REPORT = {
    "RO": (14, 3, 7.20, 10.00, 10.00, 9.49, 9.62, 8.00, 9.07),
    "RO:RURAL": (1, 2, 5.25, 5.25, 5.25, 5.25, 5.25, 5.25, 5.25),
    "RO:URBAN": (13, 1, 7.35, 10.00, 10.00, 9.50, 9.67, 8.00, 9.07),
    "AB": (5, 2, 5.35, 9.00, 9.00, 9.00, 9.00, 5.25, 6.92),
    "AB:AIUD": (4, 1, 4.44, 6.50, 6.50, 6.50, 6.50, 5.25, 5.88),
    "AB:ALBAC": (0, 1, 0, 0, 0, 0, 0, 0, 0),
    "AB:BLAJ": (1, 0, 9.00, 9.00, 9.00, 9.00, 9.00, 9.00, 9.00),
    "AB:RURAL": (1, 2, 5.25, 5.25, 5.25, 5.25, 5.25, 5.25, 5.25),
    "AB:URBAN": (4, 0, 5.37, 9.00, 9.00, 9.00, 9.00, 6.50, 7.75),
    "B": (9, 1, 8.22, 10.00, 10.00, 9.50, 9.75, 8.01, 9.30),
    "B:SECTORUL 1": (6, 1, 8.42, 10.00, 10.00, 9.50, 9.75, 9.50, 9.67),
    "B:SECTORUL 2": (3, 0, 7.84, 8.01, 8.01, 8.01, 8.01, 8.00, 8.01),
    "B:URBAN": (9, 1, 8.22, 10.00, 10.00, 9.50, 9.75, 8.01, 9.30),
    "101": (6, 1, 8.42, 10.00, 10.00, 9.50, 9.75, 9.50, 9.67),
    "102": (2, 0, 8.01, 8.01, 8.01, 8.01, 8.01, 8.01, 8.01),
    "103": (1, 0, 7.50, 7.50, 7.50, 7.50, 7.50, 7.50, 7.50),
    "201": (3, 0, 4.16, 6.50, 6.50, 6.50, 6.50, 4.99, 5.75),
    "202": (1, 1, 5.25, 5.25, 5.25, 5.25, 5.25, 5.25, 5.25),
    "203": (0, 1, 0, 0, 0, 0, 0, 0, 0),
    "205": (1, 0, 9.00, 9.00, 9.00, 9.00, 9.00, 9.00, 9.00),
}

EXPECTED_NATIONAL_BUCKETS = {
    100: 1,
    95: 2,
    90: 2,
    80: 2,
    75: 1,
    70: 1,
    65: 1,
    50: 2,
    45: 1,
    10: 1,
}


def write_delivery(root: Path, year: int = 2024, grades: dict = GRADES) -> str:
    """Write the registry, registry patches and one result file per county; return the root path."""
    year_dir = root / str(year)
    year_dir.mkdir(parents=True, exist_ok=True)
    (year_dir / "schools.csv").write_text(REGISTRY_CSV, encoding="utf-8")
    (root / "code_remaps.csv").write_text(REMAPS_CSV)
    (root / "extra_schools.csv").write_text(EXTRA_SCHOOLS_CSV)
    for county, grades_by_school in grades.items():
        records = [
            {
                "name": f"{school_id}-{i}",
                "county": county,
                "schoolCode": school_id,
                "mev": grade,
            }
            for school_id, school_grades in grades_by_school.items()
            for i, grade in enumerate(school_grades)
        ]
        (year_dir / f"{county.lower()}-candidate.json").write_text(json.dumps(records))
    return str(root)
