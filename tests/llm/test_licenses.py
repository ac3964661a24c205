from ferry.llm.licenses import find_licenses, known_licenses

GPL_NOTICE = "under the terms of the GNU General Public License as published by the Free Software Foundation"


def found_in(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    return {(r.doc_id, r.license) for r in find_licenses(docs).collect()}


def test_every_template_is_found_wherever_it_stands(spark, prose):
    templates = [(license, text) for license, texts in known_licenses().items() for text in texts]
    rows = [(i, f"{prose(3 + 11 * i)}\n{text}. {prose(40)}") for i, (_, text) in enumerate(templates)]
    rows += [(1050, prose(500)), (1051, None), (1052, ""), (1053, "the MIT License"), (1054, "license " * 2_000)]
    rows += [(1060, "This work is licenced under the " + GPL_NOTICE.upper())]
    assert found_in(spark, rows) == {(i, license) for i, (license, _) in enumerate(templates)} | {(1060, "GPL")}


def test_usual_wordings(spark):
    texts = {
        "Apache-2.0": "Licensed under the Apache License, Version 2.0",
        "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "CC-BY-4.0": "This work is licensed under a Creative Commons Attribution 4.0 International License",
        "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
        "CC-BY-SA-3.0": "available under the Creative Commons Attribution-ShareAlike 3.0 Unported License",
        "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
        "MIT": "Licensed under the MIT License",
        "ISC": "Released under the ISC license",
        "MPL-2.0": "subject to the terms of the Mozilla Public License, v. 2.0",
    }
    marks = ["{}", "({})", '"{}"', "“{}”", "/* {} */", "# {}", "[*{}*]", "<p>{}</p>"]
    cases = [(license, mark.format(text)) for license, text in texts.items() for mark in marks]
    cases.append(("MIT", "Released under the MIT License"))
    rows = [(i, text) for i, (_, text) in enumerate(cases)]
    assert found_in(spark, rows) == {(i, license) for i, (license, _) in enumerate(cases)}


def test_plan_has_no_python(spark, odd_docs, capfd):
    found = find_licenses(odd_docs)
    assert found.count() == 0
    found.explain()
    plan = capfd.readouterr().out
    assert "Python" not in plan and "Pandas" not in plan
    assert find_licenses(odd_docs.limit(0)).count() == 0
