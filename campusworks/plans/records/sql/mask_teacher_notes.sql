SELECT teacher_id, teacher_name,
       CASE WHEN secret_md5 = md5('aula-abierta') THEN note ELSE '*****' END AS note
FROM teachers
