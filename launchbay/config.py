"""Constants shared by the jobs: the missing-value marker, lookup bounds and names."""

# Text written in place of a missing value in the published CSV.
SENTINEL = "No information available"

# Years and months the lookup bot accepts (inclusive bounds).
YEAR_MIN, YEAR_MAX = 2006, 2022
MONTH_MIN, MONTH_MAX = 1, 12

# Namespace and table of the typed launch table.
FLIGHTS_NAMESPACE = "space_missions"
FLIGHTS_TABLE = f"{FLIGHTS_NAMESPACE}.flights"
QUARANTINE_TABLE = f"{FLIGHTS_NAMESPACE}.flights_quarantine"
# Table with one current row per launch.
CURRENT_TABLE = f"{FLIGHTS_NAMESPACE}.launches_current"

# Longest mission name the typed table stores.
NAME_MAX_CHARS = 255

# Column names of the published CSV, in file order.
TEXT_COLUMNS = ["flight_date", "ship_name", "flight_success_rate", "link_to_youtube"]

# Labels of the four lines of a launch card, in card order:
# date, ship, success, link to YouTube.
CARD_LABELS = ["Дата", "Корабль", "Успешность", "Ссылка на YouTube"]

# Bot command that starts a lookup: /start, optionally addressed to a bot
# name, followed by white space or the end of the text.
START_COMMAND = r"^/start(@\S*)?(\s|$)"
