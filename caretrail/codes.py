"""Normalised codes entered by sites, and the labels used for them in reports."""

# Pickup type (``tipotarv``) that marks treatment initiation.
FIRST_PICKUP_TYPE = "INICIA"

# PCR result (``codparametro``) that indicates an infection.
POSITIVE_PCR = "POSITIVO"


class ExitCode:
    """Reasons a patient left a site (``codestado``)."""

    ABANDONED = "ABANDONO"
    SUSPENDED = "SUSPENDER TRATAMENTO"
    TRANSFERRED = "TRANSFERIDO PARA"
    DIED = "OBITOU"
    DIED_RARE_SPELLING = "OBITO"


class LabTest:
    """Laboratory test types (``codexame``)."""

    VIRAL_LOAD = "CARGA VIRAL"
    CD4 = "CD4"
    LIVER_ENZYME = "ALT"
    PCR = "PCR"


class Cd4Unit:
    """Units of a CD4 result (``codparametro``)."""

    COUNT = "ABSOLUTO"
    PERCENTAGE = "PERCENTUAL"


class Status:
    """A patient's care status on a report date or at a given time after treatment initiation."""

    ACTIVE = "Active"
    NOT_ACTIVE = "Not Active"
    DROPPED_OUT = "Dropped Out"
    RETAINED = "Retained"
    NOT_RETAINED = "Not Retained"
    NOT_EVALUATED = "Not Evaluated"


class Outcome:
    """Outcomes for patients who are not in care. Other patients use their status as the outcome."""

    LOST = "LTFU"
    ABANDONED = "Abandon"
    SUSPENDED = "ART Suspend"
    TRANSFERRED = "Transferred Out"
    DEAD = "Dead"
