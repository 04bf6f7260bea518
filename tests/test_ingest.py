import pytest
from cyclotab.sources import csv_exports as CSV


def _rows(spark, cells_list):
    data = [(1, i + 1, cells) for i, cells in enumerate(cells_list)]
    return spark.createDataFrame(data, "page_id long, row_pos int, cells array<string>")


@pytest.fixture
def exports(spark):
    # Made-up export files for the test: BOM, CRLF, quoted commas, doubled quotes,
    # line breaks inside quotes, blank lines, an extra column and null markers.
    f1 = ('﻿Member State,CITY,Facility,manufacturer,Model,Energy (MeV),Notes\r\n'
          'Italy,"Rome, centre","He said ""hi""",GE,M1,18,x\r\n\r\n'
          '  Peru ,NULL,"two\nlines",,M2,#N/A,\r\n')
    f2 = "City,Model\nLima,M3\n"
    f3 = "country,Country,proton energy,PROTON ENERGY (MEV)\nA,B,1,2\n"
    return spark.createDataFrame([(1, f1), (2, f2), (3, f3)], "file_id long, csv_text string")


def test_csv_exports(spark, exports):
    recs = CSV.parse_records(exports)
    mapping = CSV.header_mapping(recs)
    hm = {(r["file_id"], r["position"]): (r["column"], r["has_country"]) for r in mapping.collect()}
    assert hm[(1, 1)] == ("country", True) and hm[(1, 6)] == ("energy_text", True) and hm[(1, 7)][0] is None
    assert hm[(2, 1)] == ("city", False)
    assert hm[(3, 1)][0] is None and hm[(3, 2)][0] == "country"
    assert hm[(3, 3)][0] is None and hm[(3, 4)][0] == "energy_text"
    rows = {(r["file_id"], r["line_no"]): tuple(r)[2:] for r in CSV.registry_rows(recs, mapping).collect()}
    assert rows[(1, 1)] == ("Italy", "Rome, centre", 'He said "hi"', "GE", "M1", "18")
    assert rows[(1, 2)] == ("  Peru ", None, "two\nlines", None, "M2", None)
    assert rows[(3, 1)] == ("B", None, None, None, None, "2")
    assert not any(k[0] == 2 for k in rows)
