"""Generate a synthetic snapshot with a high density of edge cases that are rare in real data.

Dates cluster around business rule boundaries, events share dates, card numbers repeat across site
files, and any column may be null or deliberately corrupted.
"""

from __future__ import annotations

import random
from datetime import date, datetime, time, timedelta, timezone

from caretrail.functions.labels import ABSENCE_REASONS
from caretrail.periods import add_months
from caretrail.sources import tables
from tests.support.warehouse import OTHER_SITE, SITE, WarehouseBuilder

SITES = [SITE, OTHER_SITE, 'sites\\CCC\\a, "b".mdb', "sites\\unlisted.mdb"]
FACILITY_ROWS = [
    (SITES[0], "AAA001", "Valméria", "Bralanda", "CS Um"),
    (SITES[0], "AAA002", "Valméria", None, 'CS "Dois", Norte'),
    (SITES[0], "bb", None, "Bralanda", "CS Um"),
    (SITES[1], "AAA001", "Torvela", "Bralanda", "CS Um"),
    (SITES[1], "AAA002", "Torvela", "Bralanda", None),
    (SITES[1], "", "", "", ""),
    (SITES[2], "AAA001", "Valméria", "Bralanda", "CS Um"),
    (SITES[2], "bb", "Sul/Leste 50%", "Baixo", " CS Três "),
]
REPORT_DATES = [
    date(2018, 6, 21),
    date(2018, 12, 21),
    date(2019, 3, 21),
    date(2019, 6, 21),
]
REPORT_DATES += [date(2019, 9, 21), date(2019, 12, 21)] * 2
OTHER_DATES = [date(2012, 1, 1), date(2014, 6, 1), date(2015, 10, 1), date(2016, 2, 29)]
OTHER_DATES += [
    date(2017, 1, 1),
    date(2017, 8, 31),
    date(2017, 9, 21),
    date(2019, 1, 20),
]
OTHER_DATES += [date(2019, 10, 1), date(2020, 1, 1)]
DAY_OFFSETS = [
    -91,
    -90,
    -89,
    -62,
    -61,
    -60,
    -59,
    -31,
    -30,
    -29,
    -28,
    -27,
    -1,
    -1,
    0,
    0,
    0,
    1,
    20,
]
BAD_DATES = [
    None,
    None,
    None,
    "",
    " ",
    "N/A",
    "2019-02-30",
    "31/12/2018",
    "2017-6-3",
    "1899-12-31",
]
BAD_DATES += [
    "2019-06-21T00:00",
    "2019-06-21\n",
    "\t2019-06-21",
    "1900-01-01",
    "2091-03-12",
]
NUMERIC_STRINGS = [
    "-200",
    "0",
    "199",
    "200",
    "349",
    "349.5",
    "350",
    "499",
    "500",
    " 999 ",
    "1000",
]
NUMERIC_STRINGS += ["1000.0", "1001", "5000", "80000", "10000000"]
NUMERIC_STRINGS += [None, "", "<200", "12,5", "1e3", "NaN", "5.", "7\n"]
EXIT_CODES = [
    "ABANDONO",
    "transferido para",
    "OBITOU ",
    "OBITO",
    "SUSPENDER TRATAMENTO",
    "X",
    "",
]
BIRTH_DATES = [
    "1969-07-01",
    "1968-12-31",
    "1980-01-01",
    "01/01/1980",
    "2004-12-31",
    "2005-01-01",
]
BIRTH_DATES += [
    "2010-11-30",
    "2011-01-01",
    "2014-02-10",
    "2018-10-15",
    "2019-04-01",
    "2021-01-01",
    None,
]
EXTRACT_START_DATES = ["5/3/2016 00:00:00", "05/03/2016", "31/4/2016", "5/3/16", ""]


def populate_edge_cases(
    warehouse: WarehouseBuilder, seed: int, num_cards: int = 400
) -> None:
    """Add the facilities, about twice as many patients as ``num_cards``, and the extracts."""
    generator = _EdgeCaseGenerator(warehouse, seed)
    for site, hdd, *location in FACILITY_ROWS:
        warehouse.facility(
            hdd, accessfilepath=site, **dict(zip(tables.LOCATION_COLUMNS, location))
        )
    for site in SITES:
        generator.groups(site)
        generator.history(None, site, date(2019, 1, 1))
    for nid in ["", " 7", "é", *(f"{i:04d}" for i in range(num_cards))]:
        birth_date = generator.pick(*BIRTH_DATES)
        for site in generator.random.sample(SITES, generator.pick(1, 1, 2, 3)):
            generator.record(nid, site, birth_date)
    generator.extracts(num_cards // 4)


class _EdgeCaseGenerator:
    def __init__(self, warehouse: WarehouseBuilder, seed: int) -> None:
        self.warehouse = warehouse
        self.random = random.Random(seed)

    def pick(self, *values):
        return self.random.choice(values)

    def times(self, *counts: int) -> range:
        return range(self.pick(*counts))

    def near(self, *anchor_dates: date) -> date:
        return self.pick(*anchor_dates) + timedelta(self.pick(*DAY_OFFSETS))

    def text(self, day: date) -> str | None:
        if self.random.random() < 0.1:
            return self.pick(*BAD_DATES)
        return day.strftime(
            self.pick("%Y-%m-%d", "%m/%d/%Y", " %Y-%m-%d 00:00:00", " %m/%d/%Y x")
        )

    def stored(self, site: str, day: date | None = None) -> dict:
        values = {"accessfilepath": site, "copies": self.pick(1, 1, 1, 1, 2, 3)}
        if day is not None and self.random.random() < 0.8:
            entry_date = self.pick(
                day + timedelta(30), day + timedelta(31), self.near(*OTHER_DATES)
            )
            entry_time = self.pick(time.min, time.max)
            values["entered_at"] = datetime.combine(
                entry_date, entry_time, timezone.utc
            )
        return values

    def record(self, nid: str, site: str, birth_date: str | None) -> None:
        start_date = self.near(
            *OTHER_DATES, *REPORT_DATES[:5], date(2017, 3, 1), date(2017, 6, 1)
        )
        anchor_dates = self.history(nid, site, start_date)
        if self.random.random() < 0.95:
            self.warehouse.patient(
                nid,
                self.text(start_date),
                hdd=self.pick("AAA001", "AAA001", "AAA001", "AAA002", "bb", "", None),
                sexo=self.pick("F", "F", "f ", "F", "M", None),
                datanasc=self.pick(
                    birth_date, birth_date, birth_date, self.pick(*BIRTH_DATES)
                ),
                idade=self.pick(13, 14, 999, None),
                codproveniencia=self.pick("ptv", "TESTAGEM", None),
                datadiagnostico=self.text(self.near(start_date)),
                dataabertura=self.text(start_date),
                datasaidatarv=self.pick(None, self.text(self.near(*anchor_dates))),
                codestado=self.pick(*EXIT_CODES),
                **self.stored(site),
            )

    def history(self, nid: str | None, site: str, start_date: date) -> list[date]:
        """Add visits clustered around a few anchor dates, and return those dates."""
        deadlines = [start_date + timedelta(33), start_date + timedelta(120)]
        deadlines += [add_months(start_date, months) for months in (6, 12, 12, 18)]
        anchor_dates = [
            self.pick(*deadlines, *REPORT_DATES, *OTHER_DATES[-3:])
            for _ in self.times(1, 2, 4)
        ]
        self.visits(nid, site, anchor_dates)
        self.measurements(nid, site, anchor_dates)
        self.other_care(nid, site)
        return anchor_dates

    def visits(self, nid: str | None, site: str, anchor_dates: list[date]) -> None:
        days = [self.near(*anchor_dates) for _ in self.times(0, 1, 2, 5, 9)]
        pickups = [
            (day, self.pick(self.near(*anchor_dates), day + timedelta(30)))
            for day in days
        ]
        if self.random.random() < 0.3:
            day, pickups = date(2018, 6, 1), pickups[:1]
            for _ in self.times(7, 8, 17):
                pickups.append((day, day + timedelta(30)))
                day += timedelta(self.pick(*[30] * 8, 0, 35, 35, 36, 58, 59))
        for day, next_appointment in pickups:
            self.warehouse.pickup(
                nid,
                self.text(day),
                self.text(next_appointment),
                dias=self.pick(
                    None, -1, 20, 21, 35, 36, 82, 83, 97, 98, 172, 173, 187, 188
                ),
                codregime=self.pick(*["tdf ", "TDF"] * 4, "AZT", "", None),
                tipotarv=self.pick("Inicia", "MANTER", None),
                **self.stored(site, day),
            )
        for day in (self.near(*anchor_dates) for _ in self.times(0, 1, 2, 6)):
            self.warehouse.consult(
                nid,
                self.text(day),
                self.text(self.near(*anchor_dates)),
                estadiooms=self.pick(*["I", "ii", None] * 6, "iii", "IV b"),
                **self.stored(site, day),
            )

    def measurements(
        self, nid: str | None, site: str, anchor_dates: list[date]
    ) -> None:
        days = [self.near(*anchor_dates) for _ in range(4)]
        lab_tests = [("Carga Viral", None)] * 6 + [
            ("cd4", "absoluto"),
            ("CD4", "PERCENTUAL"),
        ] * 3
        lab_tests += [
            ("CD4", None),
            ("CD4", "x"),
            ("ALT", None),
            ("alt", " "),
            ("ALT", "x"),
        ]
        lab_tests += [(None, None)]
        lab_tests += [
            ("PCR", "positivo"),
            ("PCR", "NEGATIVO"),
            ("PCR", None),
            ("Hemoglobína", None),
        ]
        for test_code, parameter_code in (
            self.pick(*lab_tests) for _ in self.times(0, 3, 8, 16)
        ):
            self.warehouse.result(
                nid,
                self.text(self.pick(*days)),
                self.pick(*NUMERIC_STRINGS, "2000", "3000", "4000"),
                codexame=test_code,
                codparametro=parameter_code,
                datapedido=self.text(days[0]),
                **self.stored(site),
            )
        for _ in self.times(0, 1, 4):
            self.warehouse.add(
                tables.VITAL_SIGNS,
                nid=nid,
                dataobservacao=self.text(self.pick(*days)),
                codobservacao=self.pick(
                    "imc", "IMC", "Peso-Criança", "Altura (cm)", "Pulso", None
                ),
                valor=self.pick(*NUMERIC_STRINGS),
                **self.stored(site),
            )

    def other_care(self, nid: str | None, site: str) -> None:
        def random_date_string() -> str | None:
            return self.text(self.near(*REPORT_DATES, date(2017, 9, 21)))

        row_factories = {
            tables.INTAKE_FORMS: lambda: {
                "gravida": self.pick(0, 1, None),
                "codnivel": self.pick("Primário", "PRIMÁRIO ", None),
                "tipoaleitamento": self.pick(" misto", "ARTIFICIAL", None),
            },
            tables.MEMBERSHIPS: lambda: {
                "numgaac": self.pick(1, 2, 3, 99, None),
                "datainscricao": random_date_string(),
                "datasaida": random_date_string(),
                "motivo": self.pick(None, "", ' mudou, "longe"\r\nnão volta\\'),
            },
            tables.TRACINGS: lambda: {
                "datacomecoufaltar": random_date_string(),
                "codmotivoabandono": self.pick(*ABSENCE_REASONS, "viajou ", "", "?"),
                "codreferencia": self.pick(None, ' a,"b"\n' * 300),
            },
            tables.MEDICINES: lambda: {
                "codtratamento": self.pick("Isoniazida 300", "COTRIMOXAZOL", None),
                "datatratamento": random_date_string(),
            },
        }
        for table, make_row in row_factories.items():
            for _ in self.times(0, 0, 0, 0, 1, 3):
                self.warehouse.add(table, nid=nid, **make_row(), **self.stored(site))

    def groups(self, site: str) -> None:
        for _ in range(25):
            self.warehouse.add(
                tables.GROUPS,
                numgaac=self.random.randint(1, 10),
                hdd=self.pick("AAA001", "AAA002", "bb", "", None),
                datainicio=self.text(self.near(*OTHER_DATES)),
                datadesintegracao=self.text(self.near(*OTHER_DATES)),
                afinidade=self.pick("Vizinhança", "VIZINHANÇA", "Trabalho", None),
                **self.stored(site),
            )

    def extracts(self, num_cards: int) -> None:
        for i, vintage in enumerate(["old", "new"] * 3):
            columns = self.random.sample(sorted(self.extract_values(num_cards)), 12)
            if i == 2:
                columns.remove("maxofdataseguimento")
            lines = [self.extract_line(columns, num_cards) for _ in range(num_cards)]
            header = ",".join(
                self.pick(name, name.upper(), f'"{name}"') for name in columns
            )
            self.warehouse.extract(
                f"site {i}+50%.txt", vintage, header, *lines, *lines[:5]
            )
        self.warehouse.extract("headless.txt", "old", "nid", "1", first_no=2)
        self.warehouse.extract("blank header.txt", "new", None, "nid", "1")
        self.warehouse.extract("broken header.txt", "new", 'nid,"hdd', "1,2")

    def extract_line(self, columns: list[str], num_cards: int) -> str | None:
        values = self.extract_values(num_cards)
        line = ",".join(self.quoted(values[name] or "") for name in columns)
        malformed_lines = [
            None,
            "",
            " ",
            f"{line},",
            f'x"{line}',
            f'"a"{line}',
            line[:30],
        ]
        return self.pick(*[line] * 30, *malformed_lines)

    def quoted(self, value: str) -> str:
        if "," in value or '"' in value or self.random.random() < 0.02:
            return '"' + value.replace('"', '""') + '"'
        return value

    def extract_values(self, num_cards: int) -> dict[str, str | None]:
        def format_short_date(day: date) -> str:
            valid_dates = [f"{day.day}-{day:%b-%y} 00:00:00", f"{day:%d-%b-%y}"] * 10
            invalid_dates = [
                "",
                "30-Feb-19",
                "5-MAR-19",
                "5-Mar-12",
                " 5-Mar-19",
                "5-Xyz-19",
            ]
            return self.pick(*valid_dates, *invalid_dates)

        site, hdd, province, district, facility = self.pick(*FACILITY_ROWS)
        pickup_date, consult_date = (
            self.pick(date(2019, 3, 5), date(2019, 3, 6)) for _ in range(2)
        )
        return {
            "provincia": self.pick(province, province, "Valmeria", "torvela", None),
            "distrito": district,
            "hdd": hdd,
            "designacao": self.pick(
                facility, facility, f"CS {self.random.randrange(num_cards)}"
            ),
            "nid": self.pick(*[f"{self.random.randrange(num_cards):04d}"] * 15, ""),
            "caminho": site,
            "datainiciotarv": self.pick(*EXTRACT_START_DATES),
            "maxofdatatarv": format_short_date(pickup_date),
            "maxofdataproxima": format_short_date(
                pickup_date + timedelta(self.pick(76, 77, 106, 107))
            ),
            "maxofdataseguimento": format_short_date(consult_date),
            "maxofdataproximaconsulta": format_short_date(
                consult_date + timedelta(self.pick(167, 168, 197, 198))
            ),
            "obs": self.pick(
                "", "", "a\\", "a\rb", 'disse "não", e saiu ' * self.pick(1, 1, 500)
            ),
        }
