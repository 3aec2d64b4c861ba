"""Jobs for student enrollments and teaching assignments."""
