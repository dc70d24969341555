"""Report lines: quoted fields, header-named columns and rejects."""

from __future__ import annotations

from pyspark.sql import functions as F

from sentinela.operators import dimension as D
from sentinela.sources.report import report_lines_from_files, split_fields

HEADER = "UF;Nome_UF;Região;Nome Região;Imediata;Nome Imediata;Município;Código Município Completo;Nome_Município"


def lines(spark, body):
    # Made-up report: six preamble lines, the header, then records.
    text = ["pre"] * 6 + [HEADER] + body
    return spark.createDataFrame([("f.csv", i + 1, t) for i, t in enumerate(text)], "file_name string, line_no int, line string")


def test_split_keeps_quoted_separators(spark):
    df = spark.createDataFrame([('a;"b;c";d',), ('"x";;',)], "line string")
    got = [r[0] for r in df.select(split_fields(F.col("line"))).collect()]
    assert got == [["a", '"b;c"', "d"], ['"x"', "", ""]]


def test_dimension_and_rejects(spark):
    body = [
        '31;MINAS;3101;R;310101;I;00001;3100001;"Nome; com ponto"',
        "31;MINAS;3101;R;310101;I;00001;3100001;Nome repetido",
        "31;MINAS;3101;R;310101;I;00001;3100001;Nome repetido",
        "x1;MINAS;3101;R;310101;I;00002;3100002;Estado ruim",
        "",
        "Fonte: exportação fictícia",
        "31;curta;3100003",
    ]
    df = lines(spark, body)
    dim = sorted((r.cod_uf or 0, r.cod_municipio, r.municipio) for r in D.conform_dimension(df).collect())
    assert dim == [(0, 3100002, "Estado ruim"), (31, 3100001, "Nome repetido"), (31, 3100001, "Nome repetido"),
                   (31, 3100001, "Nome; com ponto")]
    rejects = sorted(r.line_no for r in D.report_rejects(df).collect())
    assert rejects == [13, 14]
    scope = sorted(r.cod_municipio for r in D.scope_places(df, 31).collect())
    assert scope == [3100001, 3100001, 3100001]


def test_report_exports_read_from_text_files(spark, tmp_path):
    # Made-up export file: preamble, header, two records and a footer.
    text = "\n".join(["Relatório", "x", "x", "x", "x", "x", HEADER,
                      "31;MINAS;3101;R;310101;I;00001;3100001;Um",
                      '31;MINAS;3101;R;310101;I;00002;3100002;"Dois; com ponto"',
                      "", "Fonte: exportação"]) + "\n"
    (tmp_path / "export_a.csv").write_text(text, encoding="utf-8")
    (tmp_path / "export_b.csv").write_text(text.replace("3100001", "3100009"), encoding="utf-8")
    lines = report_lines_from_files(spark, str(tmp_path))
    assert lines.filter("line_no = 7").count() == 2
    dim = sorted((r.cod_municipio, r.municipio) for r in D.conform_dimension(lines).collect())
    assert dim == [(3100001, "Um"), (3100002, "Dois; com ponto"), (3100002, "Dois; com ponto"), (3100009, "Um")]
    assert sorted(r.line_no for r in D.report_rejects(lines).collect()) == [11, 11]
