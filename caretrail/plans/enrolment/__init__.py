"""Enrolment in multi-month dispensing, read from site extracts and compared with eligibility.

The jobs read the extract lines archived in the snapshot or, if ``imported`` is given, the output
folder of ``import_enrolment_files``.
"""
