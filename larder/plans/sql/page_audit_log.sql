SELECT * FROM page_audit_log
