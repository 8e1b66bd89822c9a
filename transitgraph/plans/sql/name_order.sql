SELECT number, {'name': designationofficial, 'id': number} AS place FROM service_points
