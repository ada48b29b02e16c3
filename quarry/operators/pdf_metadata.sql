SELECT source_id, title, author, subject, keywords, creator, producer, created, modified, page_count,
       is_encrypted, 'pdf' AS format
FROM doc_properties WHERE doc_format = 'pdf'
