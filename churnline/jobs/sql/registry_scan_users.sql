SELECT id, nombre, email, fecha_creacion FROM registry_users
