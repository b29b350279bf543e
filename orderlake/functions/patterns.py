"""Regular expressions, in Java's regex dialect as Spark evaluates them.

Flags: ``U`` makes ``\\s``, ``\\d``, ``\\b`` and case folding Unicode-aware, ``d``
makes ``\\n`` the only line terminator (so ``.`` and ``$`` treat ``\\r`` as text),
``i`` ignores case, ``m`` anchors ``^``/``$`` at lines and ``s`` lets ``.`` cross
lines. Document patterns are case-sensitive; email body patterns are not.
"""

# Order number printed in the document, e.g. BH26.0935 (no right boundary).
ORDER_NUMBER = r"(?U)(BH\d{2}\.\d{4})"

# Order date: a labelled date first, else the first date anywhere (dd/MM/yyyy).
DATE_LABELLED = r"(?U)Ngày[:\s]+(\d{2}/\d{2}/\d{4})"
DATE_ANY = r"(?U)(\d{2}/\d{2}/\d{4})"

# Dealer fields printed in the document.
DOC_TAX = r"(?U)MST[:\s]+(\d{8,15})"
DOC_NAME = r"(?dU)Đại lý[:\s]+(.+?)(?:\s+MST[:\s]|\n)"
DOC_ADDRESS = r"(?sdU)Địa chỉ[:\s]+(.+?)(?:\nSTT|\n\d+\s|\nMã hàng|$)"

# Line prefixes of a business name in the document text, used when no dealer label exists.
DOC_NAME_PREFIXES = ("CÔNG TY", "CỬA HÀNG", "HỘ KINH DOANH", "DOANH NGHIỆP")

# Dealer name labels in the email body, tried in this priority order:
# "Khách hàng", "Đại lý", "Tên" / "Tên đại lý", "Đơn vị". A colon may be ':' or '：'.
BODY_NAMES = (
    r"(?imdU)^\s*Kh[áa]ch\s*h[àa]ng\s*[:：]\s*(.+)$",
    r"(?imdU)^\s*Đ[ạa]i\s*l[ýy]\s*[:：]\s*(.+)$",
    r"(?imdU)^\s*T[êe]n(?:\s*đại\s*lý)?\s*[:：]\s*(.+)$",
    r"(?imdU)^\s*Đ[ơo]n\s*v[ịi]\s*[:：]\s*(.+)$",
)
# A "Tên :" label left at the start of a captured name.
NAME_PREFIX = r"(?iU)^T[êe]n(?:\s*đại\s*lý)?\s*[:：]\s*"
BODY_TAX = r"(?iU)\bMST\s*[:：]\s*(\d{8,15})"
BODY_ADDRESS = r"(?imdU)^\s*Đ[ịi]a\s*ch[ỉi]\s*[:：]\s*(.+)$"
BODY_PHONE = r"(?imdU)^\s*(?:Li[êe]n\s*h[ệe]|Đi[ệe]n\s*tho[ạa]i|S[ĐD]T|Tel)\s*[:：]\s*([\d\s.\-+()]+)$"

# Names damaged by a PDF font without a Unicode map: Vietnamese letters read as "n" or "■".
GARBLED = r"(?iU)thnng|nhnt|cn\s*ph[ae]n|\bnnp\b|hnng\b|■"

# Leading or trailing white space, and runs of it.
STRIP = r"(?U)^\s+|\s+$"
WHITESPACE_RUN = r"(?U)\s+"
# Line breaks as a text splitter treats them.
LINE_BREAK = r"\r\n|[\n\r\u000B\u000C\u001C\u001D\u001E\u0085\u2028\u2029]"

# A row number cell: digits only.
ALL_DIGITS = r"(?U)^\d+$"
# An amount after thousands dots are removed and the decimal comma became a point.
PLAIN_NUMBER = r"^[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)$"
