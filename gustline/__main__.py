from gustline.cli import main

main()
