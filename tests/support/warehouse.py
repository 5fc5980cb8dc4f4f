"""Build small snapshots row by row. All people and places are fictional."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from caretrail.sources import tables
from caretrail.sources.tables import ALL_TABLES, EXTRACT_LINES, Table

SITE = "sites\\AAA\\AAA001.mdb"
OTHER_SITE = "sites\\BBB\\BBB002 (cópia antiga).mdb"

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


class WarehouseBuilder:
    """Buffers rows and saves them as a snapshot. Each save appends at most one file per table."""

    def __init__(self, folder: Path) -> None:
        self.folder = folder
        self._unsaved: dict[Table, list[dict]] = defaultdict(list)
        self._pickup_ids = count(1)
        self._saves = count()

    def add(self, table: Table, copies: int = 1, **values: object) -> None:
        """Add a row. The site defaults to ``SITE``; other columns default to null."""
        assert set(values) <= set(table.columns)
        raw_values = {
            name: str(v) if type(v) is date else v for name, v in values.items()
        }
        self._unsaved[table] += [{"accessfilepath": SITE, **raw_values}] * copies

    def facility(self, hdd: str = "AAA001", **values: object) -> None:
        defaults = {"provincia": "Norte", "distrito": "Alto", "designacao": "CS Um"}
        self.add(tables.FACILITIES, hdd=hdd, **{**defaults, **values})

    def patient(self, nid: str, start: object = "2017-01-10", **values: object) -> None:
        defaults = {
            "hdd": "AAA001",
            "sexo": "F",
            "datanasc": "1990-05-05",
            "dataabertura": start,
        }
        self.add(
            tables.PATIENTS, nid=nid, datainiciotarv=start, **{**defaults, **values}
        )

    def pickup(
        self, nid: str | None, day: object, next_appointment: object = None, **values
    ) -> None:
        values.setdefault("idtarv", next(self._pickup_ids))
        self.add(
            tables.PICKUPS,
            nid=nid,
            datatarv=day,
            dataproxima=next_appointment,
            **values,
        )

    def consult(
        self, nid: str | None, day: object, next_appointment: object = None, **values
    ) -> None:
        self.add(
            tables.CONSULTS,
            nid=nid,
            dataseguimento=day,
            dataproximaconsulta=next_appointment,
            **values,
        )

    def result(
        self, nid: str | None, day: object, value: str | None, **values: object
    ) -> None:
        values.setdefault("codexame", "Carga Viral")
        self.add(
            tables.LAB_RESULTS, nid=nid, dataresultado=day, resultado=value, **values
        )

    def extract(
        self, file_name: str, vintage: str, *lines: str | None, first_no: int = 1
    ) -> None:
        for line_no, text in enumerate(lines, start=first_no):
            self.add(
                EXTRACT_LINES,
                file_name=file_name,
                vintage=vintage,
                line_no=line_no,
                line_text=text,
            )

    def save(self) -> str:
        """Write the rows added since the last save, and return the snapshot directory."""
        part_number = next(self._saves)
        for table in ALL_TABLES:
            rows = self._unsaved.pop(table, [])
            if rows or part_number == 0:
                kinds = table.kinds.items()
                schema = pa.schema(
                    {name: _ARROW_TYPES[kind.stored_type] for name, kind in kinds}
                )
                path = self.folder / table.file_name / f"part-{part_number}.parquet"
                path.parent.mkdir(parents=True, exist_ok=True)
                pq.write_table(pa.Table.from_pylist(rows, schema), path)
        return str(self.folder)
