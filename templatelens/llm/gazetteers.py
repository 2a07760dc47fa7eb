"""Gazetteers for the PII labelers, in English, German, French and Spanish."""

# Common given names.
GIVEN_NAMES = """
    Ahmed Alice Ana Andreas Anna Anne Antonio Barbara Camille Carlos Carmen Charles Claire Daniel
    David Elena Elizabeth Emily Emma Fatima François Hans Isabel James Jane Javier Jean Jennifer
    John José Joseph Juan Julia Jürgen Klaus Laura Linda Lucía Luis Lukas Manuel Maria María Marie
    Mark Mary Michael Michel Miguel Mohammed Monika Nathalie Nicolas Olivia Patricia Paul Peter
    Pierre Priya Richard Robert Sabine Sarah Sophie Stefan Susan Thomas Ursula Wei William Wolfgang
""".split()

# Common family names.
FAMILY_NAMES = """
    Ali Anderson Becker Bernard Brown Chen Davis Dubois Dupont Durand Fernández Fischer Garcia
    García Gómez González Hernández Hoffmann Johnson Jones Khan Kim Kumar Laurent Lee Lefebvre Leroy
    Li López Martin Martínez Meyer Miller Moore Moreau Müller Nguyen Patel Pérez Petit Rodríguez
    Sánchez Schmidt Schneider Schulz Singh Smith Taylor Thompson Wagner Wang Weber Williams Wilson
""".split()

# Honorifics.
TITLES = (
    "Dr Frau Herr Madame Miss Mme Monsieur Mr Mrs Ms Prof Señor Señora Sr Sra".split()
)

# Capitalised words that often precede a name but are not part of it.
NAME_PRECEDING_WORDS = (
    "And Ask By Call Contact Dear Email For From Hello Hi Patient The To With".split()
)

# Words indicating that a capitalised phrase names an organisation, a location or a work.
IMPERSONAL_WORDS = """
    Airport Association Avenue Bank City College Commons Company Corporation County Department
    Foundation General Group Hospital Hotel Inc Institute International Lake License Ltd Museum
    National Park Public River Road School Software States Street United University
""".split()

# Street name suffixes.
STREET_TYPES = (
    "Ave Avenue Blvd Boulevard Court Drive Lane Place Rd Road St Street Way".split()
)

# Common top-level domains.
TOP_LEVEL_DOMAINS = (
    "at ca ch com de edu es eu fr gov info io it mx net nl org uk us".split()
)

# Local parts of role-based email addresses, which do not identify a person.
ROLE_MAILBOXES = (
    "abuse admin contact help info no-reply noreply postmaster sales support".split()
)

# Calling codes of populous countries.
CALLING_CODES = (
    "1 7 20 27 31 32 33 34 39 41 43 44 46 48 49 52 54 55 61 62 81 82 86 90 91".split()
)

# Card number prefixes of the major payment networks.
CARD_PREFIXES = (
    "22 23 24 25 26 27 30 34 35 36 37 38 4 51 52 53 54 55 6011 62 65".split()
)

# IBAN country codes.
IBAN_COUNTRIES = (
    "AT BE CH CZ DE DK ES FI FR GB GR HU IE IT LU NL NO PL PT RO SE TR".split()
)

# Context words that precede a non-personal identifier, such as an order number.
IMPERSONAL_CUES = """
    bestellung build commande doi facture factura invoice isbn order pedido rechnung release
    revision serial sku ticket tracking version
""".split()
