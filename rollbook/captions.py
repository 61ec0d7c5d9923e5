"""Message templates and report layouts. Downstream consumers depend on the exact output format."""

# Messages stored in the visit log.
INITIAL_VISIT_MESSAGE = "База данных инициализирована"
VISIT_MESSAGE = "Hello from container {host}"

# Visit client output.
LATEST_VISITS_LIMIT = 5
VISIT_RECEIPT = "Вставлена запись: id={id}, message='{message}', at={created_at}"
VISIT_TOTAL = "Всего записей в таблице visits: {count}"
LATEST_VISITS_HEADING = "Последние {count} записей:"
VISIT_LINE = "  #{id}  {message}  ({created_at})"

# Plain-text user report. Each column format is (column, width, right-aligned, prefix).
USER_REPORT_HEADER = "SELECT вернул {count} записей из таблицы users:"
USER_REPORT_SEPARATOR = "-" * 55
USER_REPORT_COLUMN_FORMATS = (
    ("id", 3, True, ""),
    ("full_name", 20, False, "  "),
    ("email", 22, False, " "),
    ("age", 3, True, " "),
)
USER_REPORT_TOTAL = "Всего пользователей: {count}"

# HTML user report.
USER_PAGE_LANGUAGE = "ru"
USER_PAGE_TITLE = "Пользователи (таблица users)"
USER_PAGE_HEADINGS = {
    "id": "id",
    "full_name": "ФИО",
    "email": "Email",
    "age": "Возраст",
    "created_at": "Создан",
}
