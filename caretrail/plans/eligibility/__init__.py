"""Eligibility of clinically stable patients for three- and six-month dispensing."""
